"""Column names, sentinels and fixed value lists shared by the pipelines.

Operators never name real columns; only this module and ``strata.plans`` do.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sentinel written where a bank attribute is missing.
NOT_REPORTED = "NAO_INFORMADO"
# Sentinel written where a complaint row has no institution id (banking groups).
NOT_APPLICABLE = "NAO_SE_APLICA"

# Employer names known to be wrong matches: a wrong match, a duplicate of
# another employer, and a company that is not the bank of the same name.
EMPLOYER_DENYLIST = ("Apex Group", "J.P. Morgan", "Votorantim")

# Complaint type values.
TYPE_SINGLE = "Banco/financeira"
TYPE_GROUP = "Conglomerado"

# Suffix marking a registry entry that stands for a prudential group.
PRUDENTIAL_SUFFIX = " - PRUDENCIAL"
# Pattern of the tag that ends a banking-group name in the complaint files.
GROUP_TAG_PATTERN = r"[\t\n\x0B\f\r\x{85}\p{Z}]*\(conglomerado\)"
GROUP_TAG_TEXT = "(conglomerado)"

# Marker in the name of a complaint file that holds no data.
PLACEHOLDER_MARKER = "nao_ha_dados"

# Width of a company id root.
ID_WIDTH = 8

# Misread dash found in complaint-file headers (Windows-1252 byte 0x96 read
# as Latin-1) and its repair.
HEADER_REPAIRS = {"\u0096": "-"}

# ---------------------------------------------------------------- banks
BANK_COLUMNS = ("Segmento", "CNPJ", "Nome")
TRUSTED_BANK_COLUMNS = ("CNPJ", "Segmento", "Nome")

# ---------------------------------------------------------------- employers
RATING_COLUMNS = (
    "Geral",
    "Cultura_e_valores",
    "Diversidade_e_inclusao",
    "Qualidade_de_vida",
    "Alta_lideranca",
    "Remuneracao_e_beneficios",
    "Oportunidades_de_carreira",
)
PERCENT_COLUMNS = ("Recomendam_para_outras_pessoas_pct", "Perspectiva_positiva_da_empresa_pct")
COUNT_COLUMNS = ("reviews_count", "culture_count", "salaries_count", "benefits_count")
EMPLOYER_TEXT_COLUMNS = (
    "employer_website",
    "employer_headquarters",
)
EMPLOYER_COLUMNS = (
    "employer_name",
    *COUNT_COLUMNS,
    "employer_website",
    "employer_headquarters",
    "employer_founded",
    "employer_industry",
    "employer_revenue",
    "url",
    *RATING_COLUMNS,
    *PERCENT_COLUMNS,
    "Segmento",
    "Nome",
    "match_percent",
)
EMPLOYER_ALT_COLUMNS = tuple("CNPJ" if c == "Segmento" else c for c in EMPLOYER_COLUMNS)

# ---------------------------------------------------------------- complaints
C_YEAR = "Ano"
C_QUARTER = "Trimestre"
C_CATEGORY = "Categoria"
C_TYPE = "Tipo"
C_ID = "CNPJ_IF"
C_NAME = "Instituicao_financeira"
C_INDEX = "Indice"
C_TOTAL = "Quantidade_total_de_reclamacoes"
C_SOURCE = "source_file"
C_LANDED = "file_modified_at"
C_AVAILABLE = "indice_disponivel"
COMPLAINT_COLUMNS = (
    "Ano",
    "Trimestre",
    "Categoria",
    "Tipo",
    "CNPJ_IF",
    "Instituicao_financeira",
    "Indice",
    "Quantidade_de_reclamacoes_reguladas_procedentes",
    "Quantidade_de_reclamacoes_reguladas_outras",
    "Quantidade_de_reclamacoes_nao_reguladas",
    "Quantidade_total_de_reclamacoes",
    "Quantidade_total_de_clientes_CCS_e_SCR",
    "Quantidade_de_clientes_CCS",
    "Quantidade_de_clientes_SCR",
)

# ---------------------------------------------------------------- delivery
DELIVERY_RATING_COLUMNS = ("employer_name", *RATING_COLUMNS, "reviews_count", "match_percent")
METRIC_COLUMNS = ("total_reclamacoes", "indice_medio", "trimestres_com_reclamacao")
DELIVERY_COLUMNS = (*TRUSTED_BANK_COLUMNS, *DELIVERY_RATING_COLUMNS, *METRIC_COLUMNS)


def all_strings(columns) -> T.StructType:
    """A schema of nullable string fields, used to read text with no inference."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


REGISTRY_RECORD = T.StructType(
    [
        T.StructField("codigoCNPJ8", T.StringType()),
        T.StructField("nomeEntidadeInteresse", T.StringType()),
        T.StructField("codigoSegmento", T.StringType()),
        T.StructField("dataBase", T.StringType()),
        T.StructField("situacao", T.StringType()),
    ]
)
REGISTRY_RESPONSE = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("odata_context", T.StringType()),
        T.StructField("value", T.ArrayType(REGISTRY_RECORD)),
    ]
)
