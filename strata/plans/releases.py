"""What the newest quarterly complaint file changes in the delivery table.

Complaints are rolled up once, each figure twice: over all files and over all
but the newest. Old and new figures of a bank so come from one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numbers import count_value
from strata.functions.text import bank_name_key
from strata.operators.aggregates import mean_of
from strata.operators.joins import join_with_fallback
from strata.plans.delivery import DELIVERY_CTES, summary_sql, by_type, complaint_rollups
from strata.plans.sql_common import TRUSTED_COMPLAINTS_SQL, bank_key_sql, group_key_sql, with_ctes

INDEX_TOLERANCE = 1e-9  # relative difference up to which two mean indices are equal


def newest_file(raw_complaints: DataFrame) -> str | None:
    """Name of the file that landed last (the greatest name if several did);
    None without any file. Reads only the two lineage columns."""
    last = F.max(F.struct(schemas.C_LANDED, schemas.C_SOURCE))
    found = raw_complaints.where(F.col(schemas.C_SOURCE).isNotNull()).agg(last.alias("last")).first()["last"]
    return found[schemas.C_SOURCE] if found else None


def release_rollups(complaints: DataFrame, newest: str | None) -> DataFrame:
    """The figures of ``complaint_rollups`` as ``new_`` columns and, without
    the rows of file ``newest``, as ``old_`` columns. Old figures are null
    for a key that only the newest file has."""
    old = ~F.col(schemas.C_SOURCE).eqNullSafe(F.lit(newest))
    before = lambda c: F.when(old, c)
    return complaint_rollups(
        complaints,
        metrics={
            "new_total": F.sum(count_value(schemas.C_TOTAL)),
            "new_indice": mean_of(schemas.C_INDEX),
            "new_trimestres": F.count(schemas.C_QUARTER),
            "old_total": F.sum(before(count_value(schemas.C_TOTAL))),
            "old_indice": mean_of(before(F.col(schemas.C_INDEX))),
            "old_trimestres": F.when(F.count_if(old) > 0, F.count(before(F.col(schemas.C_QUARTER)))),
        },
    )


def release_diff(banks: DataFrame, complaints: DataFrame, newest: str | None) -> DataFrame:
    """Banks whose figures differ between the releases before and after the
    newest file, one row per distinct CNPJ and Nome.

    ``complaints`` are trusted complaints with their ``source_file``.
    ``change`` is ``added`` for a bank that had no figure before, else
    ``changed``. A null figure differs from any number.
    """
    rollups = release_rollups(complaints, newest)
    metrics = ["old_total", "new_total", "old_indice", "new_indice", "old_trimestres", "new_trimestres"]
    named = banks.select("CNPJ", "Nome").distinct().withColumn("nome_join", bank_name_key("Nome"))
    figures = join_with_fallback(
        named, by_type(rollups, schemas.TYPE_SINGLE, "CNPJ"), "CNPJ", by_type(rollups, schemas.TYPE_GROUP, "nome_join"), "nome_join", metrics
    )
    old, new = F.col("old_indice"), F.col("new_indice")
    close = F.abs(old - new) <= INDEX_TOLERANCE * F.greatest(F.abs(old), F.abs(new))
    same = (
        F.col("old_total").eqNullSafe(F.col("new_total"))
        & F.coalesce(close, old.isNull() & new.isNull())
        & F.col("old_trimestres").eqNullSafe(F.col("new_trimestres"))
    )
    added = F.coalesce("old_total", "old_indice", F.col("old_trimestres").cast("double")).isNull()
    return figures.where(~same).select("CNPJ", "Nome", F.when(added, "added").otherwise("changed").alias("change"), *metrics)


def _release_diff_sql() -> str:
    newest = "source_file = (SELECT source_file FROM real_files ORDER BY file_modified_at DESC, source_file DESC LIMIT 1)"
    real = f"NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}')"
    single = summary_sql("CNPJ_IF", "CNPJ", f"Tipo = '{schemas.TYPE_SINGLE}'").replace("trusted_complaints", "old_complaints")
    group = summary_sql(group_key_sql("Instituicao_financeira"), "nome_join", f"Tipo = '{schemas.TYPE_GROUP}'").replace("trusted_complaints", "old_complaints")
    body = f"""
SELECT CNPJ, Nome, CASE WHEN ot IS NULL AND oi IS NULL AND oq IS NULL THEN 'added' ELSE 'changed' END AS change,
       ot AS old_total, nt AS new_total, oi AS old_indice, ni AS new_indice, oq AS old_trimestres, nq AS new_trimestres
FROM (
  SELECT b.CNPJ, b.Nome,
         coalesce(i.total_reclamacoes, g.total_reclamacoes) AS nt, coalesce(i.indice_medio, g.indice_medio) AS ni,
         coalesce(i.trimestres_com_reclamacao, g.trimestres_com_reclamacao) AS nq,
         coalesce(oi.total_reclamacoes, og.total_reclamacoes) AS ot, coalesce(oi.indice_medio, og.indice_medio) AS oi,
         coalesce(oi.trimestres_com_reclamacao, og.trimestres_com_reclamacao) AS oq
  FROM (SELECT DISTINCT CNPJ, Nome, {bank_key_sql('Nome')} AS nome_join FROM trusted_banks) b
  LEFT JOIN complaints_by_institution i ON i.CNPJ = b.CNPJ LEFT JOIN complaints_by_group g ON g.nome_join = b.nome_join
  LEFT JOIN old_by_institution oi ON oi.CNPJ = b.CNPJ LEFT JOIN old_by_group og ON og.nome_join = b.nome_join
)
WHERE ot IS DISTINCT FROM nt OR oq IS DISTINCT FROM nq OR (oi IS NULL) <> (ni IS NULL) OR abs(oi - ni) > 1e-9 * greatest(abs(oi), abs(ni))
"""
    return with_ctes(
        body,
        **DELIVERY_CTES,
        real_files=f"SELECT * FROM complaint_extracts WHERE {real}",
        old_complaints=f"{TRUSTED_COMPLAINTS_SQL} AND NOT {newest}",
        old_by_institution=single,
        old_by_group=group,
    )


RELEASE_DIFF_SQL = _release_diff_sql()
