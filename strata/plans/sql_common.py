"""SQL text (DuckDB dialect) stating what the cleaning steps compute, used
as an independent statement of the expected rows in tests.

The regular expressions are written so that Java's and RE2's engines read
them alike, so the SQL and the Spark code apply the same character classes.
"""

from __future__ import annotations

from strata import schemas
from strata.functions.numbers import LOCALE_NUMBER, PLAIN_INTEGER
from strata.functions.text import WHITE_SPACE_CHARS


_WHITE_SPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE_CHARS)


def strip_sql(x: str) -> str:
    return f"trim({x}, {_WHITE_SPACE_SQL})"


def pad8_sql(x: str) -> str:
    k = f"nullif({strip_sql(x)}, '')"
    return f"(CASE WHEN length({k}) >= 8 THEN {k} ELSE lpad({k}, 8, '0') END)"


def bank_key_sql(x: str) -> str:
    return strip_sql(f"replace({x}, '{schemas.PRUDENTIAL_SUFFIX}', '')")


def group_key_sql(x: str) -> str:
    return strip_sql(f"regexp_replace({x}, '{schemas.GROUP_TAG_PATTERN}', '', 'g')")


def count_value_sql(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{PLAIN_INTEGER}') THEN CAST({x} AS DOUBLE) END)"


def locale_number_sql(x: str) -> str:
    t = f"nullif({strip_sql(x)}, '')"
    return (
        f"(CASE WHEN regexp_matches({t}, '{LOCALE_NUMBER}') "
        f"THEN CAST(replace(replace({t}, '.', ''), ',', '.') AS DECIMAL(18,2)) END)"
    )


def mean_sql(x: str) -> str:
    return f"(CAST(sum({x}) AS DOUBLE) / nullif(count({x}), 0))"


REGISTRY_RECORDS_SQL = """
SELECT p.page_id, CAST(t.i - 1 AS INTEGER) AS position,
       p.value[t.i].codigoCNPJ8 AS codigoCNPJ8,
       p.value[t.i].nomeEntidadeInteresse AS nomeEntidadeInteresse
FROM registry_pages p, generate_series(1, len(p.value)) AS t(i)
"""

CROSSWALK_SQL = f"""
SELECT codigoCNPJ8 AS CNPJ, nomeEntidadeInteresse AS Nome_DePara FROM (
  SELECT *, row_number() OVER (PARTITION BY codigoCNPJ8 ORDER BY page_id DESC, position DESC) AS rn
  FROM ({REGISTRY_RECORDS_SQL}) r
  WHERE codigoCNPJ8 IS NOT NULL AND codigoCNPJ8 <> ''
    AND nomeEntidadeInteresse IS NOT NULL AND nomeEntidadeInteresse <> ''
) WHERE rn = 1
"""

TRUSTED_BANKS_SQL = f"""
SELECT b.CNPJ,
       coalesce(b.Segmento, '{schemas.NOT_REPORTED}') AS Segmento,
       coalesce(CASE WHEN contains(b.Nome, '�') AND x.Nome_DePara IS NOT NULL
                     THEN x.Nome_DePara ELSE b.Nome END, '{schemas.NOT_REPORTED}') AS Nome
FROM (SELECT {pad8_sql('CNPJ')} AS CNPJ, Segmento, Nome FROM bank_registry) b
LEFT JOIN ({CROSSWALK_SQL}) x ON x.CNPJ = b.CNPJ
"""

TRUSTED_EMPLOYERS_SQL = f"""
SELECT * REPLACE (coalesce(employer_founded, '{schemas.NOT_REPORTED}') AS employer_founded)
FROM employer_ratings
WHERE employer_name IS NULL OR employer_name NOT IN ({", ".join(f"'{n}'" for n in schemas.EMPLOYER_DENYLIST)})
"""

TRUSTED_COMPLAINTS_SQL = f"""
SELECT Ano, Trimestre, Categoria, Tipo,
       coalesce({pad8_sql('CNPJ_IF')}, '{schemas.NOT_APPLICABLE}') AS CNPJ_IF,
       Instituicao_financeira,
       {locale_number_sql('Indice')} AS Indice,
       Quantidade_de_reclamacoes_reguladas_procedentes,
       Quantidade_de_reclamacoes_reguladas_outras,
       Quantidade_de_reclamacoes_nao_reguladas,
       Quantidade_total_de_reclamacoes,
       Quantidade_total_de_clientes_CCS_e_SCR,
       Quantidade_de_clientes_CCS,
       Quantidade_de_clientes_SCR,
       coalesce({strip_sql('Indice')} <> '', false) AS indice_disponivel
FROM complaint_extracts
WHERE source_file IS NULL OR NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}')
"""


def with_ctes(body: str, **ctes: str) -> str:
    """Prefix a query with named common table expressions."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


TRUSTED_CTES = {
    "crosswalk": CROSSWALK_SQL,
    "trusted_banks": TRUSTED_BANKS_SQL,
    "trusted_employers": TRUSTED_EMPLOYERS_SQL,
    "trusted_complaints": TRUSTED_COMPLAINTS_SQL,
}
