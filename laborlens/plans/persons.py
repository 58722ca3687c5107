"""Survey person records: ingest, clean, profile and report.

The person table is the large input: one row per survey respondent per year,
no key, exact repeats from files loaded twice.  Every job here is a scan
with narrow transforms followed by partially aggregated group-bys on small
keys (year, state, status), so a state holding a third of all rows adds
work to map tasks, not to one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from laborlens.functions.columns import pad_code
from laborlens.operators import stats

# The twenty survey columns kept from every yearly person file, in order.
PERSON_COLUMNS = ("st", "puma", "agep", "sex", "rac1p", "hisp", "mar", "cit",
                  "nativity", "schl", "esr", "socp", "occp", "wagp", "pincp",
                  "wkw", "dout", "dis", "dear", "deye")

# Columns of the one-year text export, in order; the survey's own names.
SUBSET_COLUMNS = ("st", "puma", "agep", "sex", "rac1p", "hisp", "msp", "cit",
                  "nativity", "schl", "esr", "socp", "occp", "wagp", "pincp",
                  "wkw", "dout", "dis", "dear", "deye", "yrnat")

DEFAULT_SKIP_YEARS = (2020,)

# Rows missing any of these cannot be used and are dropped by cleaning.
REQUIRED_COLUMNS = ("st", "schl", "esr")

# Fixed fill values for the remaining gaps.
FILL_VALUES = {"socp": "Unknown", "occp": 0, "wagp": 0, "pincp": 0, "wkw": 0, "dout": 0}

_TYPES = {"socp": StringType(), "wagp": LongType(), "pincp": LongType()}

PERSON_SCHEMA = StructType(
    [StructField(c, _TYPES.get(c, IntegerType())) for c in PERSON_COLUMNS]
    + [StructField("year", IntegerType())])

NUMERIC_PERSON_COLUMNS = tuple(c for c in PERSON_COLUMNS if c != "socp") + ("year",)


def _typed(c: str) -> Column:
    return F.col(c).try_cast(_TYPES.get(c, IntegerType()))


def typed_columns(records: DataFrame) -> list[Column]:
    """The twenty survey columns and ``year`` in their types; what ``records`` lacks is NULL."""
    present = set(records.columns)
    return [*((_typed(c) if c in present else F.lit(None).cast(_TYPES.get(c, IntegerType()))).alias(c)
              for c in PERSON_COLUMNS), F.col("year").cast("int").alias("year")]


def ingest(records: DataFrame, skip_years: Iterable[int] = DEFAULT_SKIP_YEARS) -> DataFrame:
    """Person rows of kept years with the twenty survey columns and year.

    Columns are matched by name; a column the input lacks is NULL.  Repeated
    rows and late-arriving rows stay, in their own year.
    """
    skip = list(skip_years)
    kept = records.filter(~F.col("year").isin(skip)) if skip else records
    return kept.select(*typed_columns(records))


def usable(df: DataFrame) -> Column:
    """True when a row has state, education and employment status."""
    cond = None
    for c in REQUIRED_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def clean(persons: DataFrame) -> DataFrame:
    """Drop rows without state, education or status; fill the fixed gaps."""
    kept = persons.filter(usable(persons))
    return kept.select(*[
        F.coalesce(F.col(c), F.lit(FILL_VALUES[c]).cast(_TYPES.get(c, IntegerType()))).alias(c)
        if c in FILL_VALUES else F.col(c)
        for c in persons.columns])


def column_sums(persons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Partial statistics of every column, per group of ``by`` and apart for usable rows.

    Sums of groups, files or runs add up in ``profile_from_sums``.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.count("socp").alias("n_socp")]
    for c in NUMERIC_PERSON_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"), (F.var_pop(x) * F.count(x)).alias(f"spread_{c}"),
                 F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    return persons.groupBy(*by, usable(persons).alias("usable")).agg(*aggs)


def profile_from_sums(sums: DataFrame) -> DataFrame:
    """Per column, for the loaded and the cleaned stage: missing values, stage rows, and count,
    mean, sample deviation, minimum and maximum of the numeric columns.

    The cleaned stage has the usable rows.  Where cleaning fills gaps, the filled values are one
    more group of equal values.
    """
    def entry(stage: str, c: str, n: Column, missing: Column, total: Column, mean: Column, spread: Column, low: Column, high: Column):
        return F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), missing.alias("missing"), total.alias("total"),
                        n.alias("n"), mean.alias("mean"), spread.alias("spread"), low.alias("min_value"), high.alias("max_value"))

    none, zero, entries = F.lit(None).cast("double"), F.lit(0).cast("bigint"), []
    for c in (*PERSON_COLUMNS, "year"):
        n, numeric = F.col(f"n_{c}"), c in NUMERIC_PERSON_COLUMNS
        stats = [F.col(f"{s}_{c}") if numeric else none for s in ("mean", "spread", "min", "max")]
        gaps, fill = F.col("rows") - n, F.lit(float(FILL_VALUES[c])) if numeric and c in FILL_VALUES else none
        entries.append(entry("loaded", c, n, gaps, F.col("rows"), *stats))
        missing = zero if c in FILL_VALUES else gaps
        entries.append(F.when(F.col("usable"), entry("cleaned", c, n, missing, F.col("rows"), *stats)))
        if c in FILL_VALUES:
            entries.append(F.when(F.col("usable") & (gaps > 0), entry("cleaned", c, gaps, zero, zero, fill, fill * 0, fill, fill)))
    stages = F.array(*(F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"))
                       for stage in ("loaded", "cleaned") for c in (*PERSON_COLUMNS, "year")))
    parts = sums.select(F.inline(F.array_compact(F.array(*entries))))
    keys = ["stage", "column_name"]
    means = parts.groupBy(*keys).agg((F.sum(F.col("n") * F.col("mean")) / F.nullif(F.sum("n"), F.lit(0))).alias("centre"))
    merged = parts.join(means, keys).groupBy(*keys).agg(
        F.sum("missing").alias("missing"), F.sum("total").alias("total"), F.sum("n").alias("n"), F.first("centre").alias("mean"),
        F.sum(F.col("spread") + F.col("n") * (F.col("mean") - F.col("centre")) ** 2).alias("spread"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    numeric = F.col("column_name") != "socp"
    every = sums.sparkSession.range(1).select(F.inline(stages))
    return every.join(merged, keys, "left").select(
        *keys, *(F.coalesce(c, zero).alias(c) for c in ("missing", "total")), F.when(numeric, F.coalesce("n", zero)).alias("n"),
        "mean", F.when(F.col("n") >= 2, F.sqrt(F.col("spread") / (F.col("n") - 1))).alias("stddev"), "min_value", "max_value")


def stage_profile(persons: DataFrame) -> DataFrame:
    """``profile_from_sums`` of the loaded table, from one scan."""
    return profile_from_sums(column_sums(persons))


def missing_counts(persons: DataFrame) -> DataFrame:
    """NULL counts per column before and after cleaning, in one scan.

    ``persons`` is the loaded table; the cleaned stage is derived row by row
    (usable rows, with fills applied), so both stages come from one pass.
    """
    keep = usable(persons)
    cols = list(PERSON_COLUMNS) + ["year"]
    aggs = [F.count(F.lit(1)).alias("loaded_total"),
            F.count_if(keep).alias("cleaned_total")]
    for c in cols:
        after = F.col(c) if c not in FILL_VALUES else F.coalesce(F.col(c), F.lit(FILL_VALUES[c]))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"loaded__{c}"))
        aggs.append(F.count_if(keep & after.isNull()).alias(f"cleaned__{c}"))
    wide = persons.agg(*aggs)
    entries = [F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                        F.col(f"{stage}__{c}").alias("missing"),
                        F.col(f"{stage}_total").alias("total"))
               for stage in ("loaded", "cleaned") for c in cols]
    return wide.select(F.inline(F.array(*entries)))


def describe(persons: DataFrame, columns: Sequence[str] = NUMERIC_PERSON_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per numeric column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = persons.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                        F.col(f"{c}__min").alias("min_value"),
                        F.col(f"{c}__max").alias("max_value"))
               for c in columns]
    return wide.select(F.inline(F.array(*entries)))


def retention_by_year(persons: DataFrame) -> DataFrame:
    """Loaded and kept rows per year and the kept share."""
    return (persons.groupBy("year")
            .agg(F.count(F.lit(1)).alias("loaded_rows"),
                 F.count_if(usable(persons)).alias("kept_rows"))
            .withColumn("kept_share", F.col("kept_rows") / F.col("loaded_rows")))


# ---------------------------------------------------------------- file reports

def _file_name(path: str | Column) -> Column:
    return F.regexp_extract(path if isinstance(path, Column) else F.col(path), r"([^/]*)$", 1)


def file_manifest(records: DataFrame) -> DataFrame:
    """Distinct input files with folder, name, year and row count."""
    parts = F.split(F.col("source_file"), "/")
    return (records.groupBy("source_file")
            .agg(F.min("year").alias("year"), F.count(F.lit(1)).alias("row_count"))
            .select("source_file",
                    F.try_element_at(parts, F.lit(-2)).alias("folder"),
                    _file_name("source_file").alias("file_name"),
                    "year", "row_count"))


def file_stats(records: DataFrame, wanted: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Per input file and year: rows, and non-NULL values of each wanted column."""
    present = set(records.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [(F.count(F.col(c)) if c in present else F.lit(0).cast("bigint")).alias(f"n_{c}")
             for c in wanted]
    return records.groupBy("source_file", "year").agg(*aggs)


def coverage_from_stats(stats: DataFrame,
                        skip_years: Iterable[int] = DEFAULT_SKIP_YEARS) -> DataFrame:
    """Per year: distinct files, their sorted names, rows and whether the
    year is loaded; plus a total row with year NULL."""
    skip = list(skip_years)
    per_year = stats.groupBy("year").agg(
        F.countDistinct("source_file").alias("file_count"),
        F.sort_array(F.collect_set(_file_name("source_file"))).alias("file_names"),
        F.sum("rows").cast("long").alias("row_count"))
    per_year = per_year.withColumn("loaded", ~F.col("year").isin(skip) if skip else F.lit(True))
    total = stats.agg(
        F.lit(None).cast("int").alias("year"),
        F.coalesce(F.sum(F.lit(1)), F.lit(0)).cast("long").alias("file_count"),
        F.lit(None).cast("array<string>").alias("file_names"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(None).cast("boolean").alias("loaded"))
    cols = ["year", "file_count", "file_names", "row_count", "loaded"]
    return per_year.select(*cols).unionByName(total.select(*cols))


def coverage_report(records: DataFrame,
                    skip_years: Iterable[int] = DEFAULT_SKIP_YEARS) -> DataFrame:
    """Per year: distinct files, their sorted names, rows and whether the
    year is loaded; plus a total row with year NULL."""
    stats = records.groupBy("source_file", "year").agg(F.count(F.lit(1)).alias("rows"))
    return coverage_from_stats(stats, skip_years)


def rejects_from_stats(stats: DataFrame, wanted: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Wanted columns a file lacks (no value in any of its rows)."""
    per_file = stats.groupBy("source_file").agg(
        F.min("year").alias("year"), *[F.sum(f"n_{c}").alias(c) for c in wanted])
    entries = F.array(*[F.struct(F.lit(c).alias("missing_column"), F.col(c).alias("n"))
                        for c in wanted])
    return (per_file.select("source_file", "year", F.inline(entries))
            .filter(F.col("n") == 0)
            .select("source_file", "missing_column", "year"))


def file_rejects(records: DataFrame, wanted: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Wanted columns a file lacks: NULL in every row of that file."""
    return rejects_from_stats(file_stats(records, wanted), wanted)


def subset_year(records: DataFrame, year: int,
                wanted: Sequence[str] = SUBSET_COLUMNS) -> tuple[DataFrame, list[str]]:
    """One year's wanted columns as text, plus the wanted columns it lacks.

    Integers become plain decimal text, text stays as written, NULL stays NULL.
    """
    present = set(records.columns)
    missing = [c for c in wanted if c not in present]
    cols = [F.col(c).cast("string").alias(c) for c in wanted if c in present]
    out = (records.filter(F.col("year") == year)
           .select(*cols, F.lit(str(year)).alias("year")))
    return out, missing


# ---------------------------------------------------------------- profiles

PROFILE_COLUMNS = ["year", "state_fips", "acs_population", "acs_mean_age", "acs_median_age",
                   "acs_share_bach_plus", "acs_share_disabled", "acs_labor_force_rate",
                   "acs_unemp_rate_pums", "acs_mean_wage", "acs_median_wage"]
PROFILE_FEATURES = PROFILE_COLUMNS[2:]


# Features that are means, with what is averaged, and medians, with their column.
PROFILE_MEANS = {
    "acs_mean_age": "agep", "acs_mean_wage": "wagp", "acs_share_bach_plus": "schl >= 21", "acs_share_disabled": "dis = 1",
    "acs_labor_force_rate": "esr BETWEEN 1 AND 5", "acs_unemp_rate_pums": "esr = 3"}
PROFILE_MEDIANS = {"acs_median_age": "agep", "acs_median_wage": "wagp"}

#: Size of a median's sketch, whose rank error stays well below one in a thousand.
SKETCH_SIZE = 8192


def state_profile(cleaned: DataFrame, exact: bool = True,
                  median_method: str = "percentile") -> DataFrame:
    """Nine person features per (year, state_fips).

    Medians are exact lower medians (``exact``) or approximate
    (``percentile_approx``, relative rank error 1e-4).  With the default
    ``median_method="percentile"`` everything is one aggregation pass whose
    per-group median buffers hold the group's distinct values (small for
    ages and dollar wages) and merge across map tasks.  ``"counts"`` takes
    the exact medians with ``stats.lower_medians`` instead, which never
    holds a group's distinct values in one buffer, at the cost of one more
    pass per median column.
    """
    keys = ["year", "st"]
    by_counts = exact and median_method == "counts"

    def median(c: str) -> list[Column]:
        if by_counts:
            return []
        if exact:
            return [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("double")]
        return [F.percentile_approx(F.col(c), 0.5).cast("double")]

    age_median = [m.alias("acs_median_age") for m in median("agep")]
    wage_median = [m.alias("acs_median_wage") for m in median("wagp")]
    profile = cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("acs_population"),
        *age_median, *wage_median,
        *(F.avg(F.expr(value).cast("double")).alias(name) for name, value in PROFILE_MEANS.items()),
    )
    if by_counts:
        for col, name in (("agep", "acs_median_age"), ("wagp", "acs_median_wage")):
            profile = profile.join(stats.lower_medians(cleaned, keys, col, name), keys, "left")
    named = profile.withColumn("state_fips", pad_code(F.col("st").cast("string"), 2))
    return named.select(*PROFILE_COLUMNS)


def profile_sums(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Partial person features per ``by``, year and state; ``profile_from_sketches`` merges them."""
    means = {name: F.expr(value).cast("double") for name, value in PROFILE_MEANS.items()}
    return cleaned.groupBy(*by, "year", "st").agg(
        F.count(F.lit(1)).alias("rows"), *(F.count(x).alias(f"n_{name}") for name, x in means.items()),
        *(F.sum(x).alias(f"sum_{name}") for name, x in means.items()),
        *(F.kll_sketch_agg_bigint(F.col(c).cast("bigint"), SKETCH_SIZE).alias(name) for name, c in PROFILE_MEDIANS.items()))


def profile_from_sketches(sums: DataFrame) -> DataFrame:
    """The features of ``state_profile`` with approximate medians, from partial ones."""
    merged = sums.groupBy("year", "st").agg(
        F.sum("rows").alias("acs_population"), *(F.sum(f"n_{name}").alias(f"n_{name}") for name in PROFILE_MEANS),
        *((F.sum(f"sum_{name}") / F.nullif(F.sum(f"n_{name}"), F.lit(0))).alias(name) for name in PROFILE_MEANS),
        *(F.kll_merge_agg_bigint(name, SKETCH_SIZE).alias(name) for name in PROFILE_MEDIANS))
    medians = {name: F.when(F.col(f"n_{mean}") > 0, F.kll_sketch_get_quantile_bigint(name, F.lit(0.5).cast("double"))).cast("double")
               for name, mean in (("acs_median_age", "acs_mean_age"), ("acs_median_wage", "acs_mean_wage"))}
    return merged.withColumns({"state_fips": pad_code(F.col("st").cast("string"), 2), **medians}).select(*PROFILE_COLUMNS)


def quantiles(cleaned: DataFrame, columns: Sequence[str] = ("agep", "wagp", "pincp"),
              probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
              accuracy: int = 10_000) -> DataFrame:
    """Approximate whole-table quantiles, all columns in one pass."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(F.col(c), probs, accuracy).alias(c) for c in columns]
    wide = cleaned.agg(*aggs)
    entries = []
    for c in columns:
        for i, p in enumerate(probabilities):
            entries.append(F.struct(F.lit(c).alias("column_name"),
                                    F.lit(float(p)).alias("probability"),
                                    F.col(c)[i].cast("double").alias("value")))
    return wide.select(F.inline(F.array(*entries)))

