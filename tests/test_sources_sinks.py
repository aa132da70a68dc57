"""Readers and writers round-trip through fresh folders; every input file
here is made up for the test."""

import glob
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.frames import union_aligned
from strata.plans import crosswalk, raw
from strata.sinks import save_table, write_jdbc, write_layer
from strata.sources import Connection, read_jdbc
from strata.sources.extracts import read_extract


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="strata-io-")


def write_bytes(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_tab_separated_registry_keeps_values(spark, folder):
    text = "Segmento\tCNPJ\tNome\nS1\t391\tBANCO A�B\n-\t\t BANCO C \nS2\t00000007\tBANCO D - PRUDENCIAL\n"
    write_bytes(f"{folder}/bancos.tsv", text.encode("utf-8"))
    rows = raw.read_bank_files(spark, f"{folder}/bancos.tsv").collect()
    assert [tuple(r) for r in rows] == [
        ("S1", "391", "BANCO A�B"),
        ("-", None, " BANCO C "),
        ("S2", "00000007", "BANCO D - PRUDENCIAL"),
    ]
    assert all(t == "string" for _, t in raw.read_bank_files(spark, f"{folder}/bancos.tsv").dtypes)


def test_pipe_file_with_crlf_quotes_and_empty_fields(spark, folder):
    text = 'employer_name|employer-headquarters|Geral\r\n"Banco, Bom"|São Paulo, SP|3.8\r\n\r\nOutro||\r\n'
    write_bytes(f"{folder}/emp.csv", text.encode("utf-8"))
    rows = [tuple(r) for r in raw.read_employer_files(spark, f"{folder}/emp.csv").collect()]
    assert rows == [("Banco, Bom", "São Paulo, SP", "3.8"), ("Outro", None, None)]


def _latin1_file(path, header, lines):
    body = ";".join(header) + ";\r\n" + "".join(";".join(v) + ";\r\n" for v in lines)
    write_bytes(path, body.encode("latin-1"))


def test_layer_file_count_and_replace(spark, folder):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    path = write_layer(df, folder, "trusted", "t", files=3)
    assert len(glob.glob(f"{path}/part-*.parquet")) == 3
    write_layer(df.limit(10), folder, "trusted", "t", files=1)
    assert spark.read.parquet(path).count() == 10


def test_catalog_table_overwrite_and_append(spark):
    df = spark.createDataFrame([("1", "a")], "k string, v string")
    save_table(df, "io_test", "t", "overwrite")
    save_table(df, "io_test", "t", "overwrite")
    assert spark.table("io_test.t").count() == 1
    save_table(df, "io_test", "t", "append")
    assert spark.table("io_test.t").count() == 2


class Recorder:
    """Stands for a reader or writer and keeps the options it is given."""

    def __init__(self):
        self.calls = {}

    def option(self, key, value):
        self.calls[key] = value
        return self

    def format(self, name):
        return self.option("format", name)

    def mode(self, name):
        return self.option("mode", name)

    def save(self):
        self.calls["done"] = True

    def load(self):
        return self.calls


def test_database_options():
    # Made-up connection; nothing is opened.
    conn = Connection("jdbc:postgresql://db.example:5432/banks", user="loader", password="made-up", driver="org.postgresql.Driver")
    login = {"format": "jdbc", "url": conn.url, "user": "loader", "password": "made-up", "driver": "org.postgresql.Driver"}
    writer = Recorder()
    write_jdbc(SimpleNamespace(write=writer), conn, "banks", mode="append", batch=1000, num_partitions=4)
    assert writer.calls == login | {"mode": "append", "dbtable": "banks", "batchsize": 1000, "truncate": False, "numPartitions": 4, "done": True}
    split = read_jdbc(SimpleNamespace(read=Recorder()), conn, table="banks", partition_column="id", lower_bound=0, upper_bound=9, num_partitions=3)
    bounds = {"partitionColumn": "id", "lowerBound": 0, "upperBound": 9, "numPartitions": 3}
    assert split == login | {"dbtable": "banks", "fetchsize": 10_000} | bounds
    asked = read_jdbc(SimpleNamespace(read=Recorder()), conn, query="SELECT 1 AS n")
    assert asked == login | {"query": "SELECT 1 AS n", "fetchsize": 10_000}


def test_extract_reader_prunes_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = read_extract(spark, root, "complaint_extracts").select("Ano").where("Ano = '2020'")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Ano:string>" in plan and "PushedFilters: [IsNotNull(Ano), EqualTo(Ano,2020)]" in plan


def test_medallion_from_original_file_formats(spark, folder):
    from strata.plans.inputs import FileInputs
    from strata.plans.medallion import run_layers

    # Made-up extracts in the original formats.
    write_bytes(f"{folder}/bancos.tsv", "Segmento\tCNPJ\tNome\nS1\t42\tBANCO A�O - PRUDENCIAL\nS2\t\tBANCO SEM ID\n".encode())
    header = "|".join(schemas.EMPLOYER_COLUMNS).replace("employer_website", "employer-website")
    row = ["Banco Aco", "10", "1", "1", "1", "w", "h", "1990.0", "i", "r", "u", "3.8", "4", "4", "4", "4", "4", "4", "70.0", "80.0", "S1", " BANCO AÇO ", "90"]
    write_bytes(f"{folder}/emp.csv", (header + "\r\n" + "|".join(row) + "\r\n").encode())
    cheader = "Ano;Trimestre;Categoria;Tipo;CNPJ IF;Institui\xe7\xe3o financeira;\xcdndice;a;b;c;Quantidade total de reclama\xe7\xf5es;d;e;f;"
    lines = ["2021;1\xba;X;Banco/financeira;42;BANCO A\xc7O;1,50;1;1;1;3;1;1;1;", "2021;1\xba;X;Conglomerado; ;BANCO A\xc7O (conglomerado);2,00;1;1;1;7;1;1;1;"]
    write_bytes(f"{folder}/rec/2021_tri_01.csv", (cheader + "\r\n" + "\r\n".join(lines) + "\r\n").encode("latin-1"))
    write_bytes(f"{folder}/rec/2021_tri_02_nao_ha_dados.csv", (cheader + "\r\n").encode("latin-1"))
    write_bytes(f"{folder}/pages/p1.json", '{"page_id": 1, "value": [{"codigoCNPJ8": "00000042", "nomeEntidadeInteresse": "BANCO AÇO - PRUDENCIAL"}]}'.encode())
    inputs = FileInputs(spark, f"{folder}/bancos.tsv", f"{folder}/emp.csv", f"{folder}/rec", f"{folder}/pages")
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in run_layers(spark, inputs, parquet_files=1).collect()}
    assert counts == {
        ("raw", "banks"): 2, ("raw", "employers"): 1, ("raw", "complaints"): 2, ("raw", "crosswalk"): 1,
        ("trusted", "banks"): 2, ("trusted", "employers"): 1, ("trusted", "complaints"): 2, ("delivery", "banks"): 2,
    }
    d = {r["CNPJ"]: r for r in spark.table("delivery.banks").collect()}
    assert d["00000042"]["Nome"] == "BANCO AÇO - PRUDENCIAL" and d["00000042"]["Geral"] == "3.8"
    assert d["00000042"]["total_reclamacoes"] == 3.0 and d["00000042"]["indice_medio"] == 1.5
    assert d[None]["total_reclamacoes"] is None
