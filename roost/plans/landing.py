"""Landing (bronze): typed rows of the delivered extracts.

Cleaning is one projection over the raw text cells: missing-value tokens become
null, dates are read in the accepted layouts, flags become booleans, numbers
become integers and decimal(18,2). A row with a number that cannot be read is
not landed; each offending cell goes to the quarantine with its file, column
and value. Nothing here shuffles except finding the latest delivery of each file,
which aggregates two columns into one row per delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.functions import cleaning as C
from roost.operators.joins import bounded_broadcast
from roost.schemas import (
    CENSUS_G01_MEASURES,
    CENSUS_G02_MEASURES,
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMNS,
    INT_COLUMNS,
    LISTING_COLUMNS,
    TEXT_COLUMNS,
)

LANDING_COLUMNS = LISTING_COLUMNS + ["file_name"]
QUARANTINE_COLUMNS = ["file_name", "arrived_at", "listing_id", "scrape_id", "column_name", "value", "reason"]


def latest_deliveries(extracts: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Rows of the latest delivery (greatest ``arrived_at``) of each file.

    ``delivered`` lists all deliveries when ``extracts`` may have no row of some.
    """
    deliveries = (extracts if delivered is None else delivered).groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return extracts.join(bounded_broadcast(deliveries), ["file_name", "arrived_at"], "left_semi")


def select_files(extracts: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Rows of the named files (pushed down to the scan as an IN filter)."""
    return extracts.where(F.col("file_name").isin(*file_names))


def _cell(name: str) -> Column:
    return C.null_if_token(F.col(name))


def typed_listing_columns() -> list[Column]:
    """Typed landing columns from raw text cells, in landing order."""
    out = []
    for name in LISTING_COLUMNS:
        if name in ID_COLUMNS:
            c = F.col(name).cast("bigint")
        elif name in DATE_COLUMNS:
            c = C.parse_date(_cell(name))
        elif name in FLAG_COLUMNS:
            c = C.parse_flag(_cell(name))
        elif name in INT_COLUMNS:
            c = C.parse_int(_cell(name))
        elif name in DECIMAL_COLUMNS:
            c = C.parse_money(_cell(name))
        else:
            c = _cell(name)
        out.append(c.alias(name))
    return out


def _numeric_reasons() -> list[tuple[str, Column]]:
    """(column, reason-or-null) for each numeric column of a raw extract row."""
    out = []
    for name in INT_COLUMNS + DECIMAL_COLUMNS:
        reason = C.int_violation(_cell(name)) if name in INT_COLUMNS else C.money_violation(_cell(name))
        out.append((name, reason))
    return out


def readable_numbers() -> Column:
    """True when every numeric cell of the row is missing or readable.

    A plain conjunction keeps the filter inside generated code.
    """
    cond = F.lit(True)
    for _, reason in _numeric_reasons():
        cond = cond & reason.isNull()
    return cond


def _explode_reasons(df: DataFrame, reasons: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    items = [
        F.when(r.isNotNull(), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value"), r.alias("reason")))
        for n, r in reasons
    ]
    exploded = df.select(*keep, F.explode(F.array(*items)).alias("__p")).where(F.col("__p").isNotNull())
    return exploded.select(*keep, "__p.column_name", "__p.value", "__p.reason")


def land_listings(extracts: DataFrame) -> DataFrame:
    """Typed landing rows of readable extract rows (22 columns plus file_name).

    Repeated and late rows stay; only rows with an unreadable number are left out.
    """
    return extracts.where(readable_numbers()).select(*typed_listing_columns(), F.col("file_name"))


def quarantine_listings(extracts: DataFrame) -> DataFrame:
    """One row per unreadable numeric cell of the extract rows.

    Only rows that fail the readability test are exploded into cells.
    """
    bad_rows = extracts.where(~readable_numbers())
    return _explode_reasons(bad_rows, _numeric_reasons(), ["file_name", "arrived_at", "listing_id", "scrape_id"])


def read_ids(text_rows: DataFrame) -> DataFrame:
    """Delivered rows with their id cells, given as text, as bigint; unreadable ids become null."""
    return text_rows.withColumns({c: C.parse_id(_cell(c)) for c in ID_COLUMNS})


def readable_ids() -> Column:
    """True when every id cell, given as text, is missing or a whole number."""
    cond = F.lit(True)
    for c in ID_COLUMNS:
        cond = cond & (_cell(c).isNull() | C.parse_id(_cell(c)).isNotNull())
    return cond


def quarantine_ids(text_rows: DataFrame) -> DataFrame:
    """One row per id cell, given as text, that is not a whole number."""
    reasons = [(c, F.when(_cell(c).isNotNull() & C.parse_id(_cell(c)).isNull(), F.lit("not_an_id"))) for c in ID_COLUMNS]
    kept = text_rows.where(~readable_ids()).withColumns({f"__{c}": C.parse_id(_cell(c)) for c in ("listing_id", "scrape_id")})
    cells = _explode_reasons(kept, reasons, ["file_name", "arrived_at", "__listing_id", "__scrape_id"])
    return cells.withColumnsRenamed({"__listing_id": "listing_id", "__scrape_id": "scrape_id"})


def ingest_listing_extracts(extracts: DataFrame) -> DataFrame:
    """Landing rows of every file in its latest delivery."""
    return land_listings(latest_deliveries(extracts))


def cell_violations(extracts: DataFrame) -> DataFrame:
    """Every listing cell that the landing types cannot accept, with a reason.

    Null cells and missing-value tokens are never violations.
    """
    reasons = []
    for name in LISTING_COLUMNS:
        if name in INT_COLUMNS:
            reasons.append((name, C.int_violation(_cell(name))))
        elif name in DECIMAL_COLUMNS:
            reasons.append((name, C.money_violation(_cell(name))))
        elif name in DATE_COLUMNS:
            reasons.append((name, C.date_violation(_cell(name))))
        elif name in FLAG_COLUMNS:
            reasons.append((name, C.flag_violation(_cell(name))))
    any_bad = F.lit(False)
    for _, r in reasons:
        any_bad = any_bad | r.isNotNull()
    return _explode_reasons(extracts.where(any_bad), reasons, ["file_name", "arrived_at", "listing_id"])


def file_month(file_name: Column) -> Column:
    """First day of the month a ``MM_YYYY.csv`` file is named for."""
    parts = F.regexp_extract(file_name, r"^(\d{2})_(\d{4})", 0)
    return F.try_to_date(parts, "MM_yyyy")


# ---------------------------------------------------------------- lookups


def _numeric_lookup(df: DataFrame, key: str, measures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined cells of a wide table of decimal measures."""
    readable = " AND ".join(C.money_ok_sql(m) for m in measures)
    typed = df.where(readable).selectExpr(f"`{key}`", *[f"{C.parse_money_sql(m)} AS `{m}`" for m in measures])
    pairs = ", ".join(f"'{m}', `{m}`" for m in measures)
    cells = df.selectExpr(f"`{key}`", f"stack({len(measures)}, {pairs}) AS (column_name, value)")
    bad = cells.where(f"NOT {C.money_ok_sql('value')}").withColumn("reason", F.lit("not_a_number"))
    return typed, bad


def ingest_census_g01(raw: DataFrame) -> DataFrame:
    """Typed census person counts; key kept as text, unreadable rows left out."""
    return _numeric_lookup(raw, "lga_code_2016", CENSUS_G01_MEASURES)[0]


def quarantine_census_g01(raw: DataFrame) -> DataFrame:
    return _numeric_lookup(raw, "lga_code_2016", CENSUS_G01_MEASURES)[1]


def ingest_census_g02(raw: DataFrame) -> DataFrame:
    """Typed census medians; negatives kept, unreadable rows left out."""
    return _numeric_lookup(raw, "lga_code_2016", CENSUS_G02_MEASURES)[0]


def quarantine_census_g02(raw: DataFrame) -> DataFrame:
    return _numeric_lookup(raw, "lga_code_2016", CENSUS_G02_MEASURES)[1]


def ingest_text_lookup(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text lookup landed unchanged except that missing-value tokens become null."""
    return raw.select(*[_cell(c).alias(c) for c in columns])


def ingest_lga_codes(raw: DataFrame) -> DataFrame:
    return ingest_text_lookup(raw, ["lga_code", "lga_name"])


def ingest_lga_suburbs(raw: DataFrame) -> DataFrame:
    return ingest_text_lookup(raw, ["suburb_name", "lga_name"])


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that break uniqueness (reason 'duplicate') or are null.

    Codes compare as exact text. ``occurrences`` counts rows with that value.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        key,
        F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
        "occurrences",
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL stating the same rules over the raw tables, used to test the jobs.
# Each *_SQL constant is a list of named CTE bodies or a final SELECT.

_TOKENS_SQL = ", ".join("'" + t + "'" for t in ["", "nan", "NaT", "NaN", "NA", "N/A", "NULL", "null"])


def _sql_cell(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"
    )


def _sql_int_ok(c: str) -> str:
    w = f"TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18))"
    return f"({c} IS NULL OR ({w} IS NOT NULL AND {w} = floor({w}) AND TRY_CAST({w} AS INTEGER) IS NOT NULL))"


def _sql_money(c: str) -> str:
    return f"TRY_CAST(trim({c}, ' ') AS DECIMAL(18,2))"


LANDING_CELLS_SQL = (
    "SELECT e.listing_id, e.scrape_id, e.host_id, e.file_name, e.arrived_at, "
    + ", ".join(f"{_sql_cell('e.' + c)} AS {c}" for c in LISTING_COLUMNS if c not in ID_COLUMNS)
    + " FROM listing_extracts e WHERE EXISTS (SELECT 1 FROM (SELECT file_name, max(arrived_at) AS arrived_at "
    "FROM listing_extracts GROUP BY file_name) d WHERE d.file_name = e.file_name AND d.arrived_at = e.arrived_at)"
)


def _sql_typed(c: str) -> str:
    if c in ID_COLUMNS:
        return c
    if c in DATE_COLUMNS:
        return f"{_sql_date(c)} AS {c}"
    if c in FLAG_COLUMNS:
        return f"coalesce({c} IN ('t', 'True'), false) AS {c}"
    if c in INT_COLUMNS:
        return f"CAST(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) AS INTEGER) AS {c}"
    if c in DECIMAL_COLUMNS:
        return f"{_sql_money(c)} AS {c}"
    return c


LANDING_LISTINGS_SQL = (
    "SELECT "
    + ", ".join(_sql_typed(c) for c in LISTING_COLUMNS)
    + ", file_name FROM landing_cells WHERE "
    + " AND ".join(
        [_sql_int_ok(c) for c in INT_COLUMNS] + [f"({c} IS NULL OR {_sql_money(c)} IS NOT NULL)" for c in DECIMAL_COLUMNS]
    )
)


def _sql_numeric_lookup(table: str, measures: Sequence[str]) -> str:
    cells = ", ".join(f"{_sql_cell(m)} AS {m}" for m in measures)
    typed = ", ".join(f"{_sql_money(m)} AS {m}" for m in measures)
    ok = " AND ".join(f"({m} IS NULL OR {_sql_money(m)} IS NOT NULL)" for m in measures)
    return f"SELECT lga_code_2016, {typed} FROM (SELECT lga_code_2016, {cells} FROM {table}) WHERE {ok}"


LANDING_CENSUS_G01_SQL = _sql_numeric_lookup("census_g01", CENSUS_G01_MEASURES)
LANDING_CENSUS_G02_SQL = _sql_numeric_lookup("census_g02", CENSUS_G02_MEASURES)
LANDING_LGA_CODES_SQL = f"SELECT {_sql_cell('lga_code')} AS lga_code, {_sql_cell('lga_name')} AS lga_name FROM lga_codes"
LANDING_LGA_SUBURBS_SQL = (
    f"SELECT {_sql_cell('suburb_name')} AS suburb_name, {_sql_cell('lga_name')} AS lga_name FROM lga_suburbs"
)

CHECK_LGA_CODE_KEY_SQL = """
SELECT lga_code, CASE WHEN lga_code IS NULL THEN 'null' ELSE 'duplicate' END AS reason, count(*) AS occurrences
FROM lga_codes GROUP BY lga_code HAVING lga_code IS NULL OR count(*) > 1
"""


def _sql_violation(c: str) -> str | None:
    v = _sql_cell(c)
    w = f"TRY_CAST(trim({v}, ' ') AS DECIMAL(38,18))"
    if c in INT_COLUMNS:
        return (
            f"CASE WHEN {v} IS NULL THEN NULL WHEN {w} IS NULL THEN 'not_a_number' "
            f"WHEN {w} <> floor({w}) OR TRY_CAST({w} AS INTEGER) IS NULL THEN 'not_an_integer' END"
        )
    if c in DECIMAL_COLUMNS:
        return f"CASE WHEN {v} IS NOT NULL AND {_sql_money(v)} IS NULL THEN 'not_a_number' END"
    if c in DATE_COLUMNS:
        return f"CASE WHEN {v} IS NOT NULL AND ({_sql_date(v)}) IS NULL THEN 'bad_date' END"
    if c in FLAG_COLUMNS:
        return f"CASE WHEN {v} IS NOT NULL AND {v} NOT IN ('t', 'f', 'True', 'False') THEN 'bad_flag' END"
    return None


EXTRACT_CELL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, arrived_at, listing_id, '{c}' AS column_name, {c} AS value, r AS reason "
    f"FROM (SELECT *, {_sql_violation(c)} AS r FROM listing_extracts) WHERE r IS NOT NULL"
    for c in LISTING_COLUMNS
    if _sql_violation(c) is not None
)

ALL_DELIVERY_CELLS_SQL = (
    "SELECT e.listing_id, e.scrape_id, e.host_id, e.file_name, e.arrived_at, "
    + ", ".join(f"{_sql_cell('e.' + c)} AS {c}" for c in LISTING_COLUMNS if c not in ID_COLUMNS)
    + " FROM listing_extracts e"
)

ALL_DELIVERY_LISTINGS_SQL = LANDING_LISTINGS_SQL.replace(
    ", file_name FROM landing_cells WHERE ", ", file_name, arrived_at FROM all_delivery_cells WHERE "
)
