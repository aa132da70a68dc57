"""Reports over the cleaned layers: period roll-ups, rankings, segment and
category summaries, late rows, outliers, and key and name diagnostics.

Every report aggregates before it joins or ranks, so the complaint table is
shuffled only as map-side partial aggregates; windows run over per-quarter
roll-ups, never over raw complaint rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numbers import count_value, quarter_number, to_number
from strata.functions.text import bank_name_key, is_broken, strip
from strata.operators.aggregates import group_counts, mean_of
from strata.operators.frames import common_keys, matches, preview
from strata.operators.joins import unmatched
from strata.operators.quality import key_coverage, null_profile, probe_names, repair_audit, shape
from strata.plans.delivery import DELIVERY_CTES, by_type, complaint_rollups, single_rows
from strata.plans.sql_common import (
    bank_key_sql,
    count_value_sql,
    group_key_sql,
    mean_sql,
    pad8_sql,
    strip_sql,
    with_ctes,
)

NO_REGISTRY_SEGMENT = "SEM_CADASTRO"
QUARTER_KEYS = (schemas.C_YEAR, schemas.C_QUARTER)


def identified_single_rows(complaints: DataFrame) -> DataFrame:
    """Single-institution rows that carry an id."""
    return single_rows(complaints).filter(F.col(schemas.C_ID) != F.lit(schemas.NOT_APPLICABLE))


def period_order(year: str = schemas.C_YEAR, quarter: str = schemas.C_QUARTER):
    """A sortable quarter number: year * 4 + quarter digit."""
    return F.col(year).try_cast("int") * 4 + quarter_number(quarter)


# ---------------------------------------------------------------- periods

def period_counts(complaints: DataFrame) -> DataFrame:
    return group_counts(complaints, QUARTER_KEYS)


def quarterly_totals(complaints: DataFrame) -> DataFrame:
    """Total, mean index and rows per (institution id, year, quarter)."""
    return identified_single_rows(complaints).groupBy(
        F.col(schemas.C_ID).alias("CNPJ"), F.col(schemas.C_YEAR), F.col(schemas.C_QUARTER)
    ).agg(
        F.sum(count_value(schemas.C_TOTAL)).alias("total"),
        mean_of(schemas.C_INDEX).alias("indice_medio"),
        F.count(F.lit(1)).alias("row_count"),
    )


def quarter_over_quarter(totals: DataFrame) -> DataFrame:
    """Each institution quarter's total, the total of its previous quarter
    with data, the change and the quarter's position."""
    dated = totals.where(F.col(schemas.C_YEAR).isNotNull() & F.col(schemas.C_QUARTER).isNotNull())
    w = Window.partitionBy("CNPJ").orderBy(
        F.col(schemas.C_YEAR).try_cast("int"), quarter_number(schemas.C_QUARTER), F.col(schemas.C_YEAR), F.col(schemas.C_QUARTER)
    )
    prev = F.lag("total").over(w)
    return dated.select(
        "CNPJ",
        schemas.C_YEAR,
        schemas.C_QUARTER,
        "total",
        prev.alias("prev_total"),
        (F.col("total") - prev).alias("change"),
        F.row_number().over(w).cast("int").alias("quarters_seen"),
    )


def top_per_quarter(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k institutions with the highest total per quarter.

    Spark plans the rank filter as a group limit applied before the
    shuffle, so each task forwards at most k rows per quarter.
    """
    ranked = totals.where(
        F.col(schemas.C_YEAR).isNotNull() & F.col(schemas.C_QUARTER).isNotNull() & F.col("total").isNotNull()
    )
    w = Window.partitionBy(schemas.C_YEAR, schemas.C_QUARTER).orderBy(F.col("total").desc(), F.col("CNPJ").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(schemas.C_YEAR, schemas.C_QUARTER, F.col("rank").cast("int"), "CNPJ", "total")
    )


def segment_quarter_summary(complaints: DataFrame, banks: DataFrame) -> DataFrame:
    """Complaint totals per registry segment and quarter.

    Complaints are first rolled up per (id, quarter), so the join with the
    segments moves one row per id and quarter, and a hot id costs nothing
    extra. An id listed under two segments counts toward both; an id the
    registry lacks goes to ``SEM_CADASTRO``.
    """
    per_id = identified_single_rows(complaints).groupBy(
        F.col(schemas.C_ID).alias("CNPJ"), schemas.C_YEAR, schemas.C_QUARTER
    ).agg(F.sum(count_value(schemas.C_TOTAL)).alias("total"), F.count(F.lit(1)).alias("rows"))
    segments = banks.where(F.col("CNPJ").isNotNull()).select("CNPJ", "Segmento").distinct()
    tagged = per_id.join(segments, "CNPJ", "left").withColumn(
        "Segmento", F.coalesce(F.col("Segmento"), F.lit(NO_REGISTRY_SEGMENT))
    )
    return tagged.groupBy("Segmento", schemas.C_YEAR, schemas.C_QUARTER).agg(
        F.sum("total").alias("total"),
        F.count_distinct("CNPJ").alias("institutions"),
        F.sum("rows").alias("row_count"),
    )


def category_share(complaints: DataFrame) -> DataFrame:
    """Each category's complaint total and share of its quarter's total."""
    per_cat = complaints.groupBy(schemas.C_YEAR, schemas.C_QUARTER, schemas.C_CATEGORY).agg(
        F.sum(count_value(schemas.C_TOTAL)).alias("total")
    )
    quarter_total = F.sum("total").over(Window.partitionBy(schemas.C_YEAR, schemas.C_QUARTER))
    return per_cat.withColumn(
        "share", F.when(quarter_total != 0, F.col("total") / quarter_total)
    )


FILE_QUARTER = r"^([0-9]{4})_tri_([0-9]{2})\.csv$"


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows restating an earlier quarter inside a later quarter's file."""
    file_q = F.regexp_extract(schemas.C_SOURCE, FILE_QUARTER, 1).try_cast("int") * 4 + F.regexp_extract(
        schemas.C_SOURCE, FILE_QUARTER, 2
    ).try_cast("int")
    row_q = period_order()
    lateness = (file_q - row_q).alias("quarters_late")
    rows = raw.where(F.col(schemas.C_QUARTER).isNotNull()).select(
        schemas.C_SOURCE, schemas.C_YEAR, schemas.C_QUARTER, lateness
    )
    return (
        rows.where(F.col("quarters_late") > 0)
        .groupBy(schemas.C_SOURCE, schemas.C_YEAR, schemas.C_QUARTER, "quarters_late")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(schemas.C_SOURCE, schemas.C_YEAR, schemas.C_QUARTER, F.col("quarters_late").cast("int"), "row_count")
    )


def index_outliers(totals: DataFrame, min_quarters: int = 4, factor: float = 3.0) -> DataFrame:
    """Institution quarters whose mean index exceeds ``factor`` times the
    institution's mean over its quarters (at least ``min_quarters``)."""
    rows = totals.where(F.col("indice_medio").isNotNull())
    w = Window.partitionBy("CNPJ")
    scored = rows.withColumns({"mean_index": F.avg("indice_medio").over(w), "__n": F.count(F.lit(1)).over(w)})
    return scored.where(
        (F.col("__n") >= min_quarters) & (F.col("mean_index") != 0) & (F.col("indice_medio") > factor * F.col("mean_index"))
    ).select(
        "CNPJ", schemas.C_YEAR, schemas.C_QUARTER, "indice_medio", "mean_index",
        (F.col("indice_medio") / F.col("mean_index")).alias("ratio"),
    )


def delivery_by_quarter(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Per bank and quarter, metrics from the bank's own rows by id, else
    from its banking group by name, column by column.

    The quarters are worked out once per distinct (id, name key) pair of the
    banks: the pair's own quarters and its group's quarters meet in one
    full outer join on the quarter, then every bank row takes its pair's
    rows through a null-safe join, so repeated bank rows repeat and no row
    id is needed.
    """
    dated = complaints.where(F.col(schemas.C_YEAR).isNotNull() & F.col(schemas.C_QUARTER).isNotNull())
    rollups = complaint_rollups(dated, extra_keys=QUARTER_KEYS)
    by_id = by_type(rollups, schemas.TYPE_SINGLE, "CNPJ")
    by_group = by_type(rollups, schemas.TYPE_GROUP, "nome_join")
    keyed = banks.withColumn("nome_join", bank_name_key("Nome"))
    pairs = keyed.select("CNPJ", "nome_join").distinct()
    q_cols = [schemas.C_YEAR, schemas.C_QUARTER]
    own = pairs.join(by_id, "CNPJ")
    group = pairs.join(by_group, "nome_join").select(
        F.col("CNPJ").alias("__g_cnpj"),
        F.col("nome_join").alias("__g_key"),
        *[F.col(c).alias("__g_" + c) for c in q_cols],
        *[F.col(m).alias("__g_" + m) for m in schemas.METRIC_COLUMNS],
    )
    same = (
        F.col("CNPJ").eqNullSafe(F.col("__g_cnpj"))
        & F.col("nome_join").eqNullSafe(F.col("__g_key"))
        & (F.col(schemas.C_YEAR) == F.col("__g_" + schemas.C_YEAR))
        & (F.col(schemas.C_QUARTER) == F.col("__g_" + schemas.C_QUARTER))
    )
    both = own.join(group, same, "full").select(
        F.coalesce(F.col("CNPJ"), F.col("__g_cnpj")).alias("__cnpj"),
        F.coalesce(F.col("nome_join"), F.col("__g_key")).alias("__key"),
        *[F.coalesce(F.col(c), F.col("__g_" + c)).alias(c) for c in q_cols],
        *[F.coalesce(F.col(m), F.col("__g_" + m)).alias(m) for m in schemas.METRIC_COLUMNS],
    )
    out = keyed.join(
        both,
        keyed["CNPJ"].eqNullSafe(both["__cnpj"]) & keyed["nome_join"].eqNullSafe(both["__key"]),
    )
    return out.select("CNPJ", "Nome", *q_cols, *schemas.METRIC_COLUMNS)


def rating_correlation(delivery: DataFrame) -> DataFrame:
    """Pearson correlation of the overall rating and the mean complaint
    index over delivery rows that have both."""
    obs = delivery.select(to_number("Geral", "double").alias("x"), F.col("indice_medio").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    out = obs.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mean_geral"),
        F.avg("y").alias("mean_indice"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r"))
    return out.select("n", r.alias("pearson_r"), "mean_geral", "mean_indice")


# ---------------------------------------------------------------- keys and names

def repeated_bank_ids(banks: DataFrame) -> DataFrame:
    return (
        banks.where(F.col("CNPJ").isNotNull())
        .groupBy("CNPJ")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_set("Nome")).alias("names"),
            F.array_sort(F.collect_set("Segmento")).alias("segments"),
        )
        .where(F.col("row_count") >= 2)
    )


def group_member_banks(by_group: DataFrame, banks: DataFrame) -> DataFrame:
    """Registry banks whose name key equals each complaint group's name.

    Banks are rolled up per name first, so the groups are computed once and
    join one row per key.
    """
    groups = by_group.where(F.col("nome_join").isNotNull())
    keyed = banks.select(bank_name_key("Nome").alias("nome_join"), "CNPJ").where(F.col("nome_join").isNotNull())
    members = keyed.groupBy("nome_join").agg(
        F.count(F.lit(1)).alias("bank_rows"), F.array_sort(F.collect_set("CNPJ")).alias("cnpjs")
    )
    out = groups.join(members, "nome_join", "left")
    return out.select(
        "nome_join",
        F.coalesce(F.col("bank_rows"), F.lit(0)).alias("bank_rows"),
        F.coalesce(F.col("cnpjs"), F.array().cast("array<string>")).alias("cnpjs"),
        F.col("total_reclamacoes").alias("group_total"),
    )


def employer_name_duplicates(employers: DataFrame) -> DataFrame:
    keyed = employers.select(strip("Nome").alias("nome_join"), "employer_name").where(F.col("nome_join").isNotNull())
    return (
        keyed.groupBy("nome_join")
        .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_set("employer_name")).alias("employer_names"))
        .where(F.col("row_count") >= 2)
    )


def unrepairable_names(banks: DataFrame, crosswalk: DataFrame) -> DataFrame:
    broken = banks.where(is_broken("Nome")).select("CNPJ", "Nome")
    entries = crosswalk.select(F.col("CNPJ").alias("__id"), F.lit(True).alias("__has"))
    out = broken.join(entries, broken["CNPJ"] == entries["__id"], "left")
    reason = (
        F.when(F.col("CNPJ").isNull(), "no_id").when(F.col("__has").isNull(), "no_entry").otherwise("entry_broken")
    )
    return out.select("CNPJ", "Nome", reason.alias("reason"))


def count_where_flags(raw_banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Data-quality condition counts over banks and complaints in one pass:
    both tables are tagged with their flags and counted by one aggregation."""
    f = ["broken_names", "blank_bank_ids", "missing_index", "no_id_complaints", "untagged_groups"]
    banks = raw_banks.select(
        is_broken("Nome").alias(f[0]),
        F.coalesce(strip("CNPJ") == "", F.lit(True)).alias(f[1]),
        *[F.lit(False).alias(c) for c in f[2:]],
    )
    name = F.col(schemas.C_NAME)
    cpl = complaints.select(
        F.lit(False).alias(f[0]),
        F.lit(False).alias(f[1]),
        (~F.col(schemas.C_AVAILABLE)).alias(f[2]),
        (F.col(schemas.C_ID) == schemas.NOT_APPLICABLE).alias(f[3]),
        ((F.col(schemas.C_TYPE) == schemas.TYPE_GROUP) & F.coalesce(~name.contains(schemas.GROUP_TAG_TEXT), F.lit(True))).alias(f[4]),
    )
    return banks.unionByName(cpl).agg(*[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c) for c in f])


def count_distinct_ids(complaints: DataFrame, crosswalk: DataFrame, pages: DataFrame) -> DataFrame:
    """Exact distinct id counts of complaints and crosswalk, and the number
    of registry records.

    Ids of both tables are tagged and de-duplicated in one shuffle (combined
    map-side), then counted per tag; pages contribute their array lengths.
    """
    c = complaints.where(F.col(schemas.C_ID) != schemas.NOT_APPLICABLE).select(
        F.lit("c").alias("kind"), F.col(schemas.C_ID).alias("key")
    )
    x = crosswalk.select(F.lit("x").alias("kind"), F.col("CNPJ").alias("key"))
    keys = c.unionByName(x).where(F.col("key").isNotNull()).distinct().select(
        "kind", F.lit(0).cast("long").alias("n")
    )
    records = pages.select(
        F.lit("r").alias("kind"), F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.size("value")).cast("long").alias("n")
    )
    kind = F.col("kind")
    return keys.unionByName(records).agg(
        F.count_if(kind == "c").alias("complaint_ids"),
        F.count_if(kind == "x").alias("crosswalk_ids"),
        F.coalesce(F.sum(F.when(kind == "r", F.col("n"))), F.lit(0)).cast("long").alias("registry_records"),
    )


def common_ids(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    return common_keys(banks, complaints, "CNPJ", schemas.C_ID, name="CNPJ")


def audit_key_coverage(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    bank_ids = banks.select("CNPJ")
    complaint_ids = complaints.select(schemas.C_ID).where(F.col(schemas.C_ID) != schemas.NOT_APPLICABLE)
    return key_coverage(bank_ids, complaint_ids, ("bank_ids", "complaint_ids", "common_ids"))


def _bank_keys(banks: DataFrame) -> DataFrame:
    """Bank rows and rows with an id per name key (null keys never match)."""
    return (
        banks.select(bank_name_key("Nome").alias("__key"), "CNPJ")
        .where(F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.count(F.lit(1)).alias("__rows"), F.count("CNPJ").alias("__with_id"))
    )


def audit_match_rate(employers: DataFrame, banks: DataFrame) -> DataFrame:
    """Employer rows after the exact name join with banks, and how many of
    them paired with a bank that has an id.

    Banks are counted per name key first: an employer row matching k banks
    contributes k joined rows without the k rows being produced.
    """
    keyed = employers.select(strip("Nome").alias("__key"))
    joined = keyed.join(_bank_keys(banks), "__key", "left")
    out = joined.agg(
        F.coalesce(F.sum(F.coalesce(F.col("__rows"), F.lit(1))), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum("__with_id"), F.lit(0)).cast("long").alias("matched_rows"),
    )
    return out.withColumn(
        "match_rate", F.when(F.col("joined_rows") > 0, F.col("matched_rows").cast("double") / F.col("joined_rows"))
    )


def unmatched_employers(employers: DataFrame, banks: DataFrame) -> DataFrame:
    with_id = banks.where(F.col("CNPJ").isNotNull())
    return unmatched(employers, with_id, strip("Nome"), bank_name_key("Nome")).select("employer_name", "Nome")


def name_probe(banks: DataFrame, complaints: DataFrame, terms: Sequence[str]) -> DataFrame:
    return probe_names(
        {"banks": (banks, "CNPJ", "Nome"), "complaints": (complaints, schemas.C_ID, schemas.C_NAME)}, terms
    )


def enrichment_report(delivery: DataFrame, by_institution: DataFrame) -> DataFrame:
    own = by_institution.where(F.col("total_reclamacoes").isNotNull()).select(
        F.col("CNPJ").alias("__id"), F.lit(True).alias("__own")
    )
    d = delivery.join(own, delivery["CNPJ"] == own["__id"], "left")
    rated = F.col("Geral").isNotNull()
    has_total = F.col("total_reclamacoes").isNotNull()
    own_total = F.coalesce(F.col("__own"), F.lit(False))
    return d.agg(
        F.count(F.lit(1)).alias("delivery_rows"),
        F.count_if(rated).alias("with_ratings"),
        F.count_if(has_total).alias("with_complaints"),
        F.count_if(rated & has_total).alias("with_both"),
        F.count_if(own_total).alias("total_by_id"),
        F.count_if(has_total & ~own_total).alias("total_by_group"),
        F.count_if(~has_total).alias("total_none"),
    )


def search_banks(banks: DataFrame, pattern: str, case: bool = True) -> DataFrame:
    return banks.where(matches("Nome", pattern, case)).select("CNPJ", "Segmento", "Nome")


def preview_delivery(delivery: DataFrame, n: int = 20, columns=("CNPJ", "Nome", "Geral", "total_reclamacoes", "indice_medio")) -> DataFrame:
    order = [
        F.col("total_reclamacoes").desc_nulls_last(),
        F.col("CNPJ").asc_nulls_last(),
        F.col("Nome").asc_nulls_last(),
        F.col("Geral").asc_nulls_last(),
    ]
    return preview(delivery, list(columns), n, order)


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [null_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    return shape(tables)


def audit_repair(raw_banks: DataFrame, banks: DataFrame) -> DataFrame:
    return repair_audit(raw_banks, banks, "Nome")


# ---------------------------------------------------------------- SQL statements

_SINGLE_WITH_ID = f"Tipo = '{schemas.TYPE_SINGLE}' AND CNPJ_IF <> '{schemas.NOT_APPLICABLE}'"
_TOTAL = count_value_sql("Quantidade_total_de_reclamacoes")
_QNUM = "TRY_CAST(regexp_extract(Trimestre, '^([1-4])', 1) AS INTEGER)"

QUARTERLY_TOTALS_CTE = f"""
SELECT CNPJ_IF AS CNPJ, Ano, Trimestre, sum({_TOTAL}) AS total, {mean_sql('Indice')} AS indice_medio,
       count(*) AS row_count
FROM trusted_complaints WHERE {_SINGLE_WITH_ID} GROUP BY ALL
"""
REPORT_CTES = {**DELIVERY_CTES, "quarterly_totals": QUARTERLY_TOTALS_CTE}


def _sql(body: str) -> str:
    return with_ctes(body, **REPORT_CTES)


PERIOD_COUNTS_SQL = _sql(
    "SELECT Ano, Trimestre, count(*) AS row_count FROM trusted_complaints GROUP BY ALL "
    "ORDER BY Ano ASC NULLS FIRST, Trimestre ASC NULLS FIRST"
)
QUARTERLY_TOTALS_SQL = _sql("SELECT * FROM quarterly_totals")
QUARTER_OVER_QUARTER_SQL = _sql(f"""
SELECT CNPJ, Ano, Trimestre, total,
       lag(total) OVER w AS prev_total, total - lag(total) OVER w AS change,
       CAST(row_number() OVER w AS INTEGER) AS quarters_seen
FROM quarterly_totals WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL
WINDOW w AS (PARTITION BY CNPJ ORDER BY TRY_CAST(Ano AS INTEGER), {_QNUM}, Ano, Trimestre)
""")
TOP_INSTITUTIONS_SQL = _sql("""
SELECT Ano, Trimestre, CAST(rank AS INTEGER) AS rank, CNPJ, total FROM (
  SELECT *, row_number() OVER (PARTITION BY Ano, Trimestre ORDER BY total DESC, CNPJ ASC) AS rank
  FROM quarterly_totals WHERE Ano IS NOT NULL AND Trimestre IS NOT NULL AND total IS NOT NULL
) WHERE rank <= 10
""")
SEGMENT_QUARTER_SQL = _sql(f"""
SELECT coalesce(s.Segmento, '{NO_REGISTRY_SEGMENT}') AS Segmento, c.Ano, c.Trimestre,
       sum({count_value_sql('c.Quantidade_total_de_reclamacoes')}) AS total,
       count(DISTINCT c.CNPJ_IF) AS institutions, count(*) AS row_count
FROM (SELECT * FROM trusted_complaints WHERE {_SINGLE_WITH_ID}) c
LEFT JOIN (SELECT DISTINCT CNPJ, Segmento FROM trusted_banks WHERE CNPJ IS NOT NULL) s ON s.CNPJ = c.CNPJ_IF
GROUP BY ALL
""")
CATEGORY_SHARE_SQL = _sql(f"""
SELECT Ano, Trimestre, Categoria, total,
       total / nullif(sum(total) OVER (PARTITION BY Ano, Trimestre), 0) AS share
FROM (SELECT Ano, Trimestre, Categoria, sum({_TOTAL}) AS total FROM trusted_complaints GROUP BY ALL)
""")
LATE_ARRIVALS_SQL = f"""
SELECT source_file, Ano, Trimestre, CAST(quarters_late AS INTEGER) AS quarters_late, count(*) AS row_count FROM (
  SELECT source_file, Ano, Trimestre,
         (TRY_CAST(regexp_extract(source_file, '{FILE_QUARTER}', 1) AS INTEGER) * 4
          + TRY_CAST(regexp_extract(source_file, '{FILE_QUARTER}', 2) AS INTEGER))
         - (TRY_CAST(Ano AS INTEGER) * 4 + {_QNUM}) AS quarters_late
  FROM complaint_extracts
  WHERE Trimestre IS NOT NULL AND (source_file IS NULL OR NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}'))
) WHERE quarters_late > 0 GROUP BY ALL
"""
INDEX_OUTLIERS_SQL = _sql("""
SELECT CNPJ, Ano, Trimestre, indice_medio, mean_index, indice_medio / mean_index AS ratio FROM (
  SELECT *, avg(indice_medio) OVER (PARTITION BY CNPJ) AS mean_index, count(*) OVER (PARTITION BY CNPJ) AS n
  FROM quarterly_totals WHERE indice_medio IS NOT NULL
) WHERE n >= 4 AND mean_index <> 0 AND indice_medio > 3 * mean_index
""")
DELIVERY_BY_QUARTER_SQL = _sql(f"""
SELECT b.CNPJ, b.Nome, q.Ano, q.Trimestre,
       coalesce(i.total, g.total) AS total_reclamacoes,
       coalesce(i.idx, g.idx) AS indice_medio,
       coalesce(i.n, g.n) AS trimestres_com_reclamacao
FROM (SELECT *, {bank_key_sql('Nome')} AS nome_join FROM trusted_banks) b
JOIN (
  SELECT DISTINCT p.CNPJ, p.nome_join, x.Ano, x.Trimestre FROM
    (SELECT DISTINCT CNPJ, {bank_key_sql('Nome')} AS nome_join FROM trusted_banks) p
    JOIN (
      SELECT CNPJ_IF AS k, NULL AS g, Ano, Trimestre FROM trusted_complaints WHERE Tipo = '{schemas.TYPE_SINGLE}'
      UNION ALL
      SELECT NULL AS k, {group_key_sql('Instituicao_financeira')} AS g, Ano, Trimestre FROM trusted_complaints WHERE Tipo = '{schemas.TYPE_GROUP}'
    ) x ON (x.k = p.CNPJ OR x.g = p.nome_join)
  WHERE x.Ano IS NOT NULL AND x.Trimestre IS NOT NULL
) q ON q.CNPJ IS NOT DISTINCT FROM b.CNPJ AND q.nome_join IS NOT DISTINCT FROM b.nome_join
LEFT JOIN (
  SELECT CNPJ_IF AS k, Ano, Trimestre, sum({_TOTAL}) AS total, {mean_sql('Indice')} AS idx, count(Trimestre) AS n
  FROM trusted_complaints WHERE Tipo = '{schemas.TYPE_SINGLE}' GROUP BY ALL
) i ON i.k = q.CNPJ AND i.Ano = q.Ano AND i.Trimestre = q.Trimestre
LEFT JOIN (
  SELECT {group_key_sql('Instituicao_financeira')} AS k, Ano, Trimestre, sum({_TOTAL}) AS total,
         {mean_sql('Indice')} AS idx, count(Trimestre) AS n
  FROM trusted_complaints WHERE Tipo = '{schemas.TYPE_GROUP}' GROUP BY ALL
) g ON g.k = q.nome_join AND g.Ano = q.Ano AND g.Trimestre = q.Trimestre
""")
_GERAL = "(CASE WHEN regexp_matches(" + strip_sql("Geral") + r", '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(" + strip_sql("Geral") + " AS DOUBLE) END)"
RATING_CORRELATION_SQL = _sql(f"""
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson_r,
       avg(x) AS mean_geral, avg(y) AS mean_indice
FROM (SELECT {_GERAL} AS x, indice_medio AS y FROM delivery_banks) WHERE x IS NOT NULL AND y IS NOT NULL
""")
REPEATED_BANK_IDS_SQL = _sql("""
SELECT CNPJ, count(*) AS row_count, list_sort(list_distinct(list(Nome))) AS names,
       list_sort(list_distinct(list(Segmento))) AS segments
FROM trusted_banks WHERE CNPJ IS NOT NULL GROUP BY CNPJ HAVING count(*) >= 2
""")
GROUP_MEMBER_BANKS_SQL = _sql(f"""
SELECT g.nome_join, coalesce(m.bank_rows, 0) AS bank_rows,
       coalesce(m.cnpjs, CAST([] AS VARCHAR[])) AS cnpjs, g.total_reclamacoes AS group_total
FROM complaints_by_group g
LEFT JOIN (
  SELECT {bank_key_sql('Nome')} AS k, count(*) AS bank_rows,
         list_sort(list_distinct(list(CNPJ) FILTER (WHERE CNPJ IS NOT NULL))) AS cnpjs
  FROM trusted_banks GROUP BY 1
) m ON m.k = g.nome_join
WHERE g.nome_join IS NOT NULL
""")
EMPLOYER_NAME_DUPLICATES_SQL = _sql(f"""
SELECT {strip_sql('Nome')} AS nome_join, count(*) AS row_count,
       coalesce(list_sort(list_distinct(list(employer_name) FILTER (WHERE employer_name IS NOT NULL))), CAST([] AS VARCHAR[])) AS employer_names
FROM trusted_employers WHERE Nome IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
""")
UNREPAIRABLE_NAMES_SQL = _sql("""
SELECT b.CNPJ, b.Nome,
       CASE WHEN b.CNPJ IS NULL THEN 'no_id' WHEN x.CNPJ IS NULL THEN 'no_entry' ELSE 'entry_broken' END AS reason
FROM trusted_banks b LEFT JOIN crosswalk x ON x.CNPJ = b.CNPJ
WHERE contains(b.Nome, '�')
""")
COUNT_WHERE_FLAGS_SQL = _sql(f"""
SELECT
  (SELECT count(*) FROM bank_registry WHERE contains(Nome, '�')) AS broken_names,
  (SELECT count(*) FROM bank_registry WHERE CNPJ IS NULL OR {strip_sql('CNPJ')} = '') AS blank_bank_ids,
  (SELECT count(*) FROM trusted_complaints WHERE NOT indice_disponivel) AS missing_index,
  (SELECT count(*) FROM trusted_complaints WHERE CNPJ_IF = '{schemas.NOT_APPLICABLE}') AS no_id_complaints,
  (SELECT count(*) FROM trusted_complaints WHERE Tipo = '{schemas.TYPE_GROUP}'
       AND (Instituicao_financeira IS NULL OR NOT contains(Instituicao_financeira, '{schemas.GROUP_TAG_TEXT}'))) AS untagged_groups
""")
COUNT_DISTINCT_IDS_SQL = _sql(f"""
SELECT
  (SELECT count(DISTINCT CNPJ_IF) FROM trusted_complaints WHERE CNPJ_IF <> '{schemas.NOT_APPLICABLE}') AS complaint_ids,
  (SELECT count(DISTINCT CNPJ) FROM crosswalk) AS crosswalk_ids,
  (SELECT CAST(coalesce(sum(coalesce(len(value), 0)), 0) AS BIGINT) FROM registry_pages) AS registry_records
""")
COMMON_IDS_SQL = _sql("""
SELECT DISTINCT CNPJ FROM trusted_banks WHERE CNPJ IS NOT NULL
INTERSECT SELECT DISTINCT CNPJ_IF FROM trusted_complaints WHERE CNPJ_IF IS NOT NULL
""")
AUDIT_KEY_COVERAGE_SQL = _sql(f"""
SELECT
  (SELECT count(DISTINCT CNPJ) FROM trusted_banks) AS bank_ids,
  (SELECT count(DISTINCT CNPJ_IF) FROM trusted_complaints WHERE CNPJ_IF <> '{schemas.NOT_APPLICABLE}') AS complaint_ids,
  (SELECT count(*) FROM (SELECT DISTINCT CNPJ FROM trusted_banks WHERE CNPJ IS NOT NULL
     INTERSECT SELECT DISTINCT CNPJ_IF FROM trusted_complaints WHERE CNPJ_IF <> '{schemas.NOT_APPLICABLE}')) AS common_ids
""")
_EMPLOYER_BANK_JOIN = f"""
(SELECT {strip_sql('Nome')} AS k FROM trusted_employers) e
LEFT JOIN (SELECT {bank_key_sql('Nome')} AS k, CNPJ FROM trusted_banks) b ON b.k = e.k
"""
AUDIT_MATCH_RATE_SQL = _sql(f"""
SELECT count(*) AS joined_rows, count(b.CNPJ) AS matched_rows,
       CASE WHEN count(*) > 0 THEN count(b.CNPJ) / count(*) END AS match_rate
FROM {_EMPLOYER_BANK_JOIN}
""")
UNMATCHED_EMPLOYERS_SQL = _sql(f"""
SELECT employer_name, Nome FROM trusted_employers e
WHERE NOT EXISTS (SELECT 1 FROM trusted_banks b WHERE b.CNPJ IS NOT NULL
                  AND {bank_key_sql('b.Nome')} = {strip_sql('e.Nome')})
""")
NAME_PROBE_TERMS = ("CREDITO", "Banco Ti", "ÇU")
AUDIT_NAME_PROBE_SQL = _sql(f"""
SELECT DISTINCT t.term, 'banks' AS source, b.CNPJ AS id, b.Nome AS name
FROM trusted_banks b, (SELECT unnest([{", ".join(f"'{t}'" for t in NAME_PROBE_TERMS)}]) AS term) t
WHERE contains(lower(b.Nome), lower(t.term))
UNION
SELECT DISTINCT t.term, 'complaints', c.CNPJ_IF, c.Instituicao_financeira
FROM trusted_complaints c, (SELECT unnest([{", ".join(f"'{t}'" for t in NAME_PROBE_TERMS)}]) AS term) t
WHERE contains(lower(c.Instituicao_financeira), lower(t.term))
""")
AUDIT_ENRICHMENT_SQL = _sql("""
SELECT count(*) AS delivery_rows,
       count(*) FILTER (WHERE Geral IS NOT NULL) AS with_ratings,
       count(*) FILTER (WHERE total_reclamacoes IS NOT NULL) AS with_complaints,
       count(*) FILTER (WHERE Geral IS NOT NULL AND total_reclamacoes IS NOT NULL) AS with_both,
       count(*) FILTER (WHERE i.CNPJ IS NOT NULL) AS total_by_id,
       count(*) FILTER (WHERE total_reclamacoes IS NOT NULL AND i.CNPJ IS NULL) AS total_by_group,
       count(*) FILTER (WHERE total_reclamacoes IS NULL) AS total_none
FROM delivery_banks d
LEFT JOIN (SELECT CNPJ FROM complaints_by_institution WHERE total_reclamacoes IS NOT NULL) i ON i.CNPJ = d.CNPJ
""")
SEARCH_PATTERN = "COOPERATIVA .* LTDA$"
SEARCH_NAMES_SQL = _sql(f"SELECT CNPJ, Segmento, Nome FROM trusted_banks WHERE regexp_matches(Nome, '{SEARCH_PATTERN}')")
PREVIEW_DELIVERY_SQL = _sql("""
SELECT CNPJ, Nome, Geral, total_reclamacoes, indice_medio FROM delivery_banks
ORDER BY total_reclamacoes DESC NULLS LAST, CNPJ ASC NULLS LAST, Nome ASC, Geral ASC NULLS LAST LIMIT 20
""")
AUDIT_REPAIR_SQL = _sql("""
SELECT (SELECT count(*) FROM bank_registry) AS bank_rows,
       (SELECT count(*) FROM bank_registry WHERE contains(Nome, '�')) AS broken_before,
       (SELECT count(*) FROM trusted_banks WHERE contains(Nome, '�')) AS broken_after,
       (SELECT count(*) FROM bank_registry WHERE contains(Nome, '�'))
         - (SELECT count(*) FROM trusted_banks WHERE contains(Nome, '�')) AS repaired
""")


# ---------------------------------------------------------------- approximate

def approx_institutions_per_quarter(complaints: DataFrame) -> DataFrame:
    from strata.operators.sketches import approx_distinct_by

    return approx_distinct_by(identified_single_rows(complaints), QUARTER_KEYS, schemas.C_ID, "approx_institutions")


def approx_index_percentiles(complaints: DataFrame) -> DataFrame:
    from strata.operators.sketches import approx_quantiles_by

    return approx_quantiles_by(complaints, QUARTER_KEYS, schemas.C_INDEX, (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def institution_item(complaints: DataFrame):
    """The institution key of a complaint row: its id, or for rows without
    one, its stripped name."""
    return F.when(F.col(schemas.C_ID) == schemas.NOT_APPLICABLE, strip(schemas.C_NAME)).otherwise(F.col(schemas.C_ID))


def heavy_hitters(complaints: DataFrame, threshold: float = 0.01) -> DataFrame:
    from strata.operators.sketches import frequent_items

    return frequent_items(complaints, institution_item(complaints), threshold, "key", "approx_share")


HEAVY_HITTERS_SQL = _sql(f"""
SELECT key, n / (SELECT count(*) FROM trusted_complaints) AS approx_share FROM (
  SELECT CASE WHEN CNPJ_IF = '{schemas.NOT_APPLICABLE}' THEN {strip_sql('Instituicao_financeira')} ELSE CNPJ_IF END AS key,
         count(*) AS n
  FROM trusted_complaints GROUP BY 1
) WHERE n >= 0.01 * (SELECT count(*) FROM trusted_complaints)
""")
EXACT_INSTITUTIONS_PER_QUARTER_SQL = _sql(
    f"SELECT Ano, Trimestre, count(DISTINCT CNPJ_IF) AS approx_institutions FROM trusted_complaints WHERE {_SINGLE_WITH_ID} GROUP BY ALL"
)
INDEX_VALUES_PER_QUARTER_SQL = _sql(
    "SELECT Ano, Trimestre, list(CAST(Indice AS DOUBLE) ORDER BY Indice) AS v FROM trusted_complaints WHERE Indice IS NOT NULL GROUP BY ALL"
)


# ---------------------------------------------------------------- restatements and segments

def file_quarter():
    """Quarter number (year * 4 + quarter) a file's name says it holds."""
    return F.regexp_extract(schemas.C_SOURCE, FILE_QUARTER, 1).try_cast("int") * 4 + F.regexp_extract(
        schemas.C_SOURCE, FILE_QUARTER, 2
    ).try_cast("int")


def restatement_impact(raw: DataFrame) -> DataFrame:
    """How restatements in later files change an institution's quarter.

    Per single-institution id and quarter that later files restated: the
    total from on-time files (file quarter not after the row's quarter),
    the total from later files, the number of later files, and the total of
    both. Rows are rolled up per (id, quarter, lateness) before the final
    grouping, so a hot institution costs one partial row per task.
    """
    from strata.plans.trusted import clean_complaints

    cleaned = identified_single_rows(clean_complaints(raw, keep=(schemas.C_SOURCE,)))
    dated = cleaned.where(F.col(schemas.C_YEAR).isNotNull() & F.col(schemas.C_QUARTER).isNotNull())
    late = F.coalesce(file_quarter() > period_order(), F.lit(False))
    tagged = dated.select(
        F.col(schemas.C_ID).alias("CNPJ"), schemas.C_YEAR, schemas.C_QUARTER, schemas.C_SOURCE,
        late.alias("late"), count_value(schemas.C_TOTAL).alias("n"),
    )
    out = tagged.groupBy("CNPJ", schemas.C_YEAR, schemas.C_QUARTER).agg(
        F.sum(F.when(~F.col("late"), F.col("n"))).alias("on_time_total"),
        F.sum(F.when(F.col("late"), F.col("n"))).alias("late_total"),
        F.count_distinct(F.when(F.col("late"), F.col(schemas.C_SOURCE))).alias("late_files"),
        F.sum("n").alias("total"),
    )
    return out.where(F.col("late_files") > 0)


def segment_ratings(delivery: DataFrame) -> DataFrame:
    """Per registry segment: bank rows, rows with a rating, mean overall
    rating and mean complaint index over the delivery table."""
    geral = to_number("Geral", "double")
    return delivery.groupBy("Segmento").agg(
        F.count(F.lit(1)).alias("bank_rows"),
        F.count(geral).alias("rated_rows"),
        F.avg(geral).alias("mean_geral"),
        F.avg("indice_medio").alias("mean_indice"),
    )


RESTATEMENT_IMPACT_SQL = _sql(f"""
SELECT CNPJ, Ano, Trimestre,
       sum(n) FILTER (WHERE NOT late) AS on_time_total,
       sum(n) FILTER (WHERE late) AS late_total,
       count(DISTINCT source_file) FILTER (WHERE late) AS late_files,
       sum(n) AS total
FROM (
  SELECT coalesce({pad8_sql('CNPJ_IF')}, '{schemas.NOT_APPLICABLE}') AS CNPJ,
         Ano, Trimestre, source_file,
         coalesce((TRY_CAST(regexp_extract(source_file, '{FILE_QUARTER}', 1) AS INTEGER) * 4
                   + TRY_CAST(regexp_extract(source_file, '{FILE_QUARTER}', 2) AS INTEGER))
                  > (TRY_CAST(Ano AS INTEGER) * 4 + {_QNUM}), false) AS late,
         {_TOTAL} AS n
  FROM complaint_extracts
  WHERE Tipo = '{schemas.TYPE_SINGLE}' AND Ano IS NOT NULL AND Trimestre IS NOT NULL
    AND (source_file IS NULL OR NOT contains(source_file, '{schemas.PLACEHOLDER_MARKER}'))
) WHERE CNPJ <> '{schemas.NOT_APPLICABLE}'
GROUP BY ALL HAVING count(DISTINCT source_file) FILTER (WHERE late) > 0
""")
SEGMENT_RATINGS_SQL = _sql(f"""
SELECT Segmento, count(*) AS bank_rows, count(g) AS rated_rows, avg(g) AS mean_geral, avg(indice_medio) AS mean_indice
FROM (SELECT *, {_GERAL} AS g FROM delivery_banks) GROUP BY Segmento
""")
