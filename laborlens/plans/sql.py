"""DuckDB SQL stating the results of the deterministic jobs, used by tests as
an independent check.  Views carry the input tables' names.  The statements
restate each job's rules directly in SQL over the raw grids and records."""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END)"


def _int(x: str, t: str = "BIGINT") -> str:
    return f"CAST(trunc({_num(x)}) AS {t})"


def _pad(x: str, w: int) -> str:
    c = f"nullif(regexp_replace({_strip(x)}, '\\.0$', ''), '')"
    return f"lpad({c}, CAST(greatest(length({c}), {w}) AS INTEGER), '0')"


def _key(x: str) -> str:
    u = f"upper({_strip(x)})"
    return (f"(CASE {u} WHEN 'OCC CODE' THEN 'OCC_CODE' WHEN 'OCC TITLE' THEN 'OCC_TITLE' "
            f"WHEN 'NAICS TITLE' THEN 'NAICS_TITLE' ELSE {u} END)")


def _labels(x: str) -> str:
    return (f"(CASE {x} WHEN 0 THEN 'N/A' WHEN 1 THEN 'Civilian: At Work' "
            f"WHEN 2 THEN 'Civilian: Has Job, Not Working' WHEN 3 THEN 'Unemployed' "
            f"WHEN 4 THEN 'Armed Forces: At Work' WHEN 5 THEN 'Armed Forces: Not at Work' "
            f"WHEN 6 THEN 'Not in Labor Force' END)")


_COUNTY_HEADERS = {"laus": "LAUS Code", "st": "State FIPS Code", "co": "County FIPS Code",
                   "nm": "County Name/State Abbreviation", "yr": "Year", "lf": "Labor Force",
                   "em": "Employed", "un": "Unemployed", "rt": "Unemployment Rate (%)"}

# County workbooks typed into county rows.
COUNTY_CTE = f"""
cg AS (SELECT * FROM county_sheet_rows),
cext AS (SELECT path, max(row_no) AS last_row FROM cg GROUP BY path),
chdr AS (SELECT path, unnest(cells) AS hv, generate_subscripts(cells, 1) AS i FROM cg WHERE row_no = 1),
cpos AS (SELECT path, {", ".join(f"min(i) FILTER (WHERE {_strip('hv')} = '{v}') AS p_{k}" for k, v in _COUNTY_HEADERS.items())}
         FROM chdr GROUP BY path),
crows AS (SELECT g.cells, p.* FROM cg g JOIN cext e USING (path) LEFT JOIN cpos p USING (path)
          WHERE g.row_no > 1 AND g.row_no <= e.last_row - 4
            AND len(list_filter(g.cells, lambda x: x IS NOT NULL)) > 0),
ctyped AS (SELECT cells[p_laus] AS laus_code, {_pad('cells[p_st]', 2)} AS state_fips,
                  {_pad('cells[p_co]', 3)} AS county_fips, cells[p_nm] AS county_name,
                  {_int('cells[p_yr]', 'INTEGER')} AS year, {_int('cells[p_lf]')} AS labor_force,
                  {_int('cells[p_em]')} AS employed, {_int('cells[p_un]')} AS unemployed,
                  {_num('cells[p_rt]')} AS unemployment_rate FROM crows),
county AS (SELECT laus_code, state_fips, county_fips, state_fips || county_fips AS fips, county_name,
                  year, labor_force, employed, unemployed, unemployment_rate
           FROM ctyped WHERE year IS NOT NULL AND labor_force IS NOT NULL),
state AS (SELECT year, state_fips,
                 CAST(coalesce(sum(labor_force), 0) AS BIGINT) AS total_labor_force,
                 CAST(coalesce(sum(employed), 0) AS BIGINT) AS total_employed,
                 CAST(coalesce(sum(unemployed), 0) AS BIGINT) AS total_unemployed,
                 CASE WHEN coalesce(sum(labor_force), 0) = 0 THEN NULL
                      ELSE 100.0 * coalesce(sum(unemployed), 0) / coalesce(sum(labor_force), 0) END
                   AS state_unemployment_rate
          FROM county GROUP BY year, state_fips)"""

_WAGE_HEADERS = {"area": "AREA", "area_title": "AREA_TITLE", "naics": "NAICS",
                 "naics_title": "NAICS_TITLE", "occ_code": "OCC_CODE", "occ_title": "OCC_TITLE",
                 "tot_emp": "TOT_EMP", "a_mean": "A_MEAN", "a_median": "A_MEDIAN",
                 "a_pct10": "A_PCT10", "a_pct90": "A_PCT90"}

# Wage workbooks typed into wage rows of every area (national rows removed).
WAGES_CTE = f"""
wg AS (SELECT * FROM wage_sheet_rows),
wext AS (SELECT path, max(row_no) AS last_row FROM wg GROUP BY path),
whdr AS (SELECT path, unnest(cells) AS hv, generate_subscripts(cells, 1) AS i FROM wg WHERE row_no = 0),
wpos AS (SELECT path, {", ".join(f"min(i) FILTER (WHERE {_key('hv')} = '{v}') AS p_{k}" for k, v in _WAGE_HEADERS.items())}
         FROM whdr GROUP BY path),
wrows AS (SELECT g.path, g.cells, p.* EXCLUDE (path) FROM wg g JOIN wext e USING (path) LEFT JOIN wpos p USING (path)
          WHERE g.row_no > 0 AND g.row_no <= e.last_row - 4),
wall AS (SELECT TRY_CAST(regexp_extract(path, '_([0-9]+)[^_/]*$', 1) AS INTEGER) AS year,
                cells[p_area] AS area, {_strip('cells[p_area_title]')} AS area_title,
                cells[p_naics] AS naics, cells[p_naics_title] AS naics_title,
                cells[p_occ_code] AS occ_code, cells[p_occ_title] AS occ_title,
                {_num('cells[p_tot_emp]')} AS tot_emp, {_num('cells[p_a_mean]')} AS a_mean,
                {_num('cells[p_a_median]')} AS a_median, {_num('cells[p_a_pct10]')} AS a_pct10,
                {_num('cells[p_a_pct90]')} AS a_pct90, {_pad('cells[p_area]', 2)} AS state_fips
         FROM wrows WHERE {_strip('cells[p_area_title]')} IS DISTINCT FROM 'U.S.'),
wages AS (SELECT * FROM wall WHERE state_fips IN
          (SELECT state_fips FROM state_codes WHERE state_fips NOT IN ('23', '33', '46'))),
wages52 AS (SELECT * FROM wall WHERE state_fips IN (SELECT state_fips FROM state_codes))"""

_INTEGRATED_SELECT = """SELECT w.year, w.state_fips, s.total_labor_force, s.total_employed, s.total_unemployed,
       s.state_unemployment_rate, w.occ_code, w.occ_title, w.tot_emp, w.a_mean, w.a_median,
       w.a_pct10, w.a_pct90"""

INTEGRATED_CTE = f"""
integrated AS ({_INTEGRATED_SELECT} FROM wages w JOIN state s ON w.year = s.year AND w.state_fips = s.state_fips
               WHERE w.occ_code IS DISTINCT FROM '00-0000'),
complete AS (SELECT * FROM integrated WHERE state_unemployment_rate IS NOT NULL AND a_median IS NOT NULL
             AND a_mean IS NOT NULL AND total_labor_force IS NOT NULL)"""

_PERSON_COLS = ["st", "puma", "agep", "sex", "rac1p", "hisp", "mar", "cit", "nativity", "schl",
                "esr", "socp", "occp", "wagp", "pincp", "wkw", "dout", "dis", "dear", "deye"]
_FILLS = {"socp": "'Unknown'", "occp": "0", "wagp": "0", "pincp": "0", "wkw": "0", "dout": "0"}

# Loaded (year 2020 skipped) and cleaned person rows.
PERSONS_CTE = f"""
loaded AS (SELECT {", ".join(_PERSON_COLS)}, year FROM person_records WHERE year <> 2020),
cleaned AS (SELECT {", ".join(f"coalesce({c}, {_FILLS[c]}) AS {c}" if c in _FILLS else c for c in _PERSON_COLS)}, year
            FROM loaded WHERE st IS NOT NULL AND schl IS NOT NULL AND esr IS NOT NULL)"""

# Cost-index sheet reshaped to one row per series and period.
COST_CTE = """
kh AS (SELECT path, unnest(cells) AS label, generate_subscripts(cells, 1) AS i
       FROM cost_index_rows WHERE row_no = 3),
kp AS (SELECT * FROM kh WHERE i > 1 AND label IS NOT NULL),
klong AS (SELECT """ + _strip("r.cells[1]") + """ AS series_id, kp.label AS period_label,
                 TRY_CAST(regexp_extract(kp.label, '[0-9]{4}') AS INTEGER) AS year,
                 nullif(regexp_extract(kp.label, 'Qtr[0-9]'), '') AS quarter,
                 """ + _num("r.cells[kp.i]") + """ AS value
          FROM cost_index_rows r JOIN kp ON r.path = kp.path WHERE r.row_no > 3),
growth AS (SELECT year, avg(value) AS eci_pct_change FROM klong
           WHERE series_id = 'CIU1010000000000A' AND quarter = 'Qtr4' AND value IS NOT NULL
             AND year IS NOT NULL GROUP BY year)"""

_PRICE_NORM = "trim(lower(replace(replace(hv, chr(13), ' '), chr(10), ' ')))"

# Price workbooks located and read into category rows.
PRICE_CTE = f"""
ph AS (SELECT path, min(row_no) FILTER (WHERE starts_with({_strip("lower(replace(replace(cells[1], chr(13), ' '), chr(10), ' '))")}, 'indent')) AS header_row
       FROM price_index_rows GROUP BY path),
phc AS (SELECT r.path, unnest(r.cells) AS hv, generate_subscripts(r.cells, 1) AS i
        FROM price_index_rows r JOIN ph ON r.path = ph.path AND r.row_no = ph.header_row),
ppos AS (SELECT path,
                min(i) FILTER (WHERE contains({_PRICE_NORM}, 'expenditure') AND contains({_PRICE_NORM}, 'category')) AS c_cat,
                min(i) FILTER (WHERE contains({_PRICE_NORM}, 'relative') AND contains({_PRICE_NORM}, 'importance')) AS c_imp,
                min(i) FILTER (WHERE contains({_PRICE_NORM}, 'unadjusted percent change')) AS c_chg
         FROM phc GROUP BY path),
playout AS (SELECT ph.path, TRY_CAST(regexp_extract(regexp_extract(ph.path, '[^/]*$'), '([0-9]{{4}})[0-9]{{2}}', 1) AS INTEGER) AS year,
                   ph.header_row, ppos.c_cat, ppos.c_imp, ppos.c_chg
            FROM ph LEFT JOIN ppos ON ph.path = ppos.path),
prow AS (SELECT l.year, r.row_no, {_strip("r.cells[l.c_cat]")} AS category,
                {_num("r.cells[l.c_imp]")} AS relative_importance, {_num("r.cells[l.c_chg]")} AS annual_inflation_pct, r.path
         FROM price_index_rows r JOIN playout l ON r.path = l.path
         WHERE l.header_row IS NOT NULL AND l.c_cat IS NOT NULL AND l.c_imp IS NOT NULL AND l.c_chg IS NOT NULL
           AND r.row_no > l.header_row),
inflation AS (SELECT year, category, arg_min(relative_importance, row_no) AS relative_importance,
                     arg_min(annual_inflation_pct, row_no) AS annual_inflation_pct
              FROM prow WHERE category IN ('All items', 'All items less food and energy', 'Food', 'Energy',
                                           'Shelter', 'Medical care services', 'Transportation services')
              GROUP BY path, year, category)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _unpivot(source: str, entries: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT {e} FROM {source}" for e in entries)


STATEMENTS: dict[str, str] = {}

STATEMENTS["county_labor_clean"] = _with(COUNTY_CTE) + " SELECT * FROM county"
STATEMENTS["state_labor_totals"] = _with(COUNTY_CTE) + " SELECT * FROM state"
STATEMENTS["county_counts_by_year"] = _with(COUNTY_CTE) + """
 SELECT year, count(*) AS county_rows, count(DISTINCT fips) AS distinct_counties FROM county GROUP BY year"""
STATEMENTS["state_labor_with_codes"] = _with(COUNTY_CTE) + """
 SELECT s.*, c.abbr, c.name FROM state s LEFT JOIN state_codes c ON s.state_fips = c.state_fips"""
STATEMENTS["occupation_wages_clean"] = _with(WAGES_CTE) + " SELECT * FROM wages"
STATEMENTS["wage_sheet_columns"] = """
 SELECT path, position, raw_header, canonical, year FROM (
   SELECT path, CAST(i - 1 AS INTEGER) AS position, hv AS raw_header, """ + _key("hv") + """ AS canonical,
          TRY_CAST(regexp_extract(path, '_([0-9]+)[^_/]*$', 1) AS INTEGER) AS year
   FROM (SELECT path, unnest(cells) AS hv, generate_subscripts(cells, 1) AS i FROM wage_sheet_rows WHERE row_no = 0))
 WHERE raw_header IS NOT NULL"""
STATEMENTS["integrate_labor_wages"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE) + " SELECT * FROM integrated"
STATEMENTS["integrate_all_states"] = _with(COUNTY_CTE, WAGES_CTE) + f"""
 {_INTEGRATED_SELECT} FROM wages52 w JOIN state s ON w.year = s.year AND w.state_fips = s.state_fips
 WHERE w.occ_code IS DISTINCT FROM '00-0000'"""

STATEMENTS["cost_index_long"] = _with(COST_CTE) + " SELECT series_id, period_label, year, quarter, value FROM klong"
STATEMENTS["series_year_end_values"] = _with(COST_CTE) + """
 SELECT series_id, year, avg(value) AS q4_value FROM klong
 WHERE quarter = 'Qtr4' AND value IS NOT NULL AND year IS NOT NULL GROUP BY series_id, year"""
STATEMENTS["wage_growth_yearly"] = _with(COST_CTE) + " SELECT * FROM growth"
STATEMENTS["price_sheet_layout"] = _with(PRICE_CTE) + """
 SELECT path, year, CAST(header_row AS INTEGER) AS header_row, CAST(c_cat - 1 AS INTEGER) AS category_col,
        CAST(c_imp - 1 AS INTEGER) AS importance_col, CAST(c_chg - 1 AS INTEGER) AS change_col FROM playout"""
STATEMENTS["category_inflation"] = _with(PRICE_CTE) + " SELECT * FROM inflation"
STATEMENTS["inflation_wide"] = _with(PRICE_CTE) + """
 SELECT year,
   avg(annual_inflation_pct) FILTER (WHERE category = 'All items') AS all_items,
   avg(annual_inflation_pct) FILTER (WHERE category = 'All items less food and energy') AS all_items_less_food_and_energy,
   avg(annual_inflation_pct) FILTER (WHERE category = 'Food') AS food,
   avg(annual_inflation_pct) FILTER (WHERE category = 'Energy') AS energy,
   avg(annual_inflation_pct) FILTER (WHERE category = 'Shelter') AS shelter,
   avg(annual_inflation_pct) FILTER (WHERE category = 'Medical care services') AS medical_care_services,
   avg(annual_inflation_pct) FILTER (WHERE category = 'Transportation services') AS transportation_services
 FROM inflation GROUP BY year"""
STATEMENTS["macro_indicators"] = _with(COST_CTE, PRICE_CTE) + """
 SELECT g.year, g.eci_pct_change, i.annual_inflation_pct AS cpi_inflation_pct,
        g.eci_pct_change - i.annual_inflation_pct AS real_wage_growth
 FROM growth g JOIN inflation i ON g.year = i.year AND i.category = 'All items'"""

STATEMENTS["ingest_person_files"] = _with(PERSONS_CTE) + " SELECT * FROM loaded"
STATEMENTS["clean_persons"] = _with(PERSONS_CTE) + " SELECT * FROM cleaned"
STATEMENTS["person_missing_counts"] = _with(PERSONS_CTE) + " " + _unpivot(
    "loaded", [f"'loaded' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS total"
               for c in _PERSON_COLS + ["year"]]) + " UNION ALL " + _unpivot(
    "cleaned", [f"'cleaned', '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*)" for c in _PERSON_COLS + ["year"]])
STATEMENTS["person_describe"] = _with(PERSONS_CTE) + " " + _unpivot(
    "cleaned", [f"'{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
                f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value"
                for c in _PERSON_COLS + ["year"] if c != "socp"])
STATEMENTS["person_retention_by_year"] = """
 SELECT year, count(*) AS loaded_rows,
        count(*) FILTER (WHERE st IS NOT NULL AND schl IS NOT NULL AND esr IS NOT NULL) AS kept_rows,
        count(*) FILTER (WHERE st IS NOT NULL AND schl IS NOT NULL AND esr IS NOT NULL) / count(*) AS kept_share
 FROM person_records WHERE year <> 2020 GROUP BY year"""
STATEMENTS["person_coverage_report"] = """
 WITH y AS (SELECT year, count(DISTINCT source_file) AS file_count,
                   list_sort(list_distinct(list(regexp_extract(source_file, '[^/]*$')))) AS file_names,
                   count(*) AS row_count, year <> 2020 AS loaded
            FROM person_records GROUP BY year)
 SELECT * FROM y UNION ALL
 SELECT NULL, sum(file_count), NULL, sum(row_count), NULL FROM y"""
STATEMENTS["person_file_manifest"] = """
 SELECT source_file, split_part(source_file, '/', -2) AS folder, regexp_extract(source_file, '[^/]*$') AS file_name,
        min(year) AS year, count(*) AS row_count FROM person_records GROUP BY source_file"""
STATEMENTS["person_file_rejects"] = "SELECT source_file, missing_column, year FROM (" + _unpivot(
    "person_records GROUP BY source_file",
    [f"source_file, '{c}' AS missing_column, min(year) AS year, count({c}) AS n" for c in _PERSON_COLS]
) + ") WHERE n = 0"
STATEMENTS["subset_person_year"] = "SELECT " + ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" for c in _PERSON_COLS if c not in ("mar",)
) + ", '2019' AS year FROM person_records WHERE year = 2019"
STATEMENTS["state_person_profile_exact"] = _with(PERSONS_CTE) + """
 SELECT year, lpad(CAST(st AS VARCHAR), CAST(greatest(length(CAST(st AS VARCHAR)), 2) AS INTEGER), '0') AS state_fips,
        count(*) AS acs_population, avg(agep) AS acs_mean_age,
        CAST(quantile_disc(agep, 0.5) AS DOUBLE) AS acs_median_age,
        avg(CAST(schl >= 21 AS INTEGER)) AS acs_share_bach_plus, avg(CAST(dis = 1 AS INTEGER)) AS acs_share_disabled,
        avg(CAST(esr BETWEEN 1 AND 5 AS INTEGER)) AS acs_labor_force_rate, avg(CAST(esr = 3 AS INTEGER)) AS acs_unemp_rate_pums,
        avg(wagp) AS acs_mean_wage, CAST(quantile_disc(wagp, 0.5) AS DOUBLE) AS acs_median_wage
 FROM cleaned GROUP BY 1, 2"""
STATEMENTS["decode_person_labels"] = _with(PERSONS_CTE) + f"""
 SELECT p.st, p.esr, p.agep, p.year, c.name AS state_name, {_labels('p.esr')} AS status_label
 FROM cleaned p LEFT JOIN state_codes c ON p.st = c.state_code"""
STATEMENTS["status_counts"] = _with(PERSONS_CTE) + f"""
 SELECT esr, {_labels('esr')} AS label, count(*) AS persons FROM cleaned GROUP BY esr"""
STATEMENTS["state_status_counts"] = _with(PERSONS_CTE) + f"""
 SELECT c.name AS state_name, {_labels('p.esr')} AS status_label, count(*) AS persons
 FROM cleaned p JOIN state_codes c ON p.st = c.state_code
 WHERE c.name IS NOT NULL AND {_labels('p.esr')} IS NOT NULL GROUP BY 1, 2"""
_AGES = f"ages AS (SELECT agep, {_labels('esr')} AS status_label FROM cleaned WHERE agep IS NOT NULL AND {_labels('esr')} IS NOT NULL)"
STATEMENTS["age_histogram_by_status"] = _with(PERSONS_CTE, _AGES, """
b AS (SELECT min(agep) AS lo, max(agep) AS hi, (max(agep) - min(agep)) / 50.0 AS w FROM ages),
grid AS (SELECT DISTINCT a.status_label, g.bin FROM ages a, b,
         (SELECT CAST(range AS INTEGER) AS bin FROM range(50)) g WHERE b.w > 0 OR g.bin = 0),
counted AS (SELECT status_label, CASE WHEN w > 0 THEN CAST(least(49, floor((agep - lo) / w)) AS INTEGER) ELSE 0 END AS bin,
            count(*) AS persons FROM ages, b GROUP BY 1, 2)""") + """
 SELECT g.status_label, g.bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper,
        coalesce(c.persons, 0) AS persons
 FROM grid g CROSS JOIN b LEFT JOIN counted c ON g.status_label = c.status_label AND g.bin = c.bin"""


def _box(source: str, value: str, key: str) -> str:
    return f"""
q AS (SELECT {key}, count({value}) AS n_values, quantile_cont({value}, 0.25) AS q1,
             quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3
      FROM {source} WHERE {value} IS NOT NULL GROUP BY {key}),
wsk AS (SELECT s.{key}, min({value}) FILTER (WHERE {value} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
               max({value}) FILTER (WHERE {value} <= q3 + 1.5 * (q3 - q1)) AS whisker_high
        FROM {source} s JOIN q USING ({key}) WHERE {value} IS NOT NULL GROUP BY s.{key}),
box AS (SELECT q.*, CAST(wsk.whisker_low AS DOUBLE) AS whisker_low, CAST(wsk.whisker_high AS DOUBLE) AS whisker_high,
               (SELECT count(*) FROM {source} s WHERE s.{key} = q.{key} AND s.{value} IS NOT NULL
                  AND (s.{value} < wsk.whisker_low OR s.{value} > wsk.whisker_high)) AS outlier_count
        FROM q JOIN wsk USING ({key}))"""


STATEMENTS["age_box_by_status"] = _with(PERSONS_CTE, _AGES, _box("ages", "agep", "status_label")) + """
 SELECT status_label, n_values AS persons, q1, median, q3, whisker_low, whisker_high, outlier_count FROM box"""

STATEMENTS["wage_rate_correlation"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE, """
r AS (SELECT state_unemployment_rate AS x, a_median AS y,
             rank() OVER (ORDER BY state_unemployment_rate) + (count(*) OVER (PARTITION BY state_unemployment_rate) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY a_median) + (count(*) OVER (PARTITION BY a_median) - 1) / 2.0 AS ry
      FROM complete)""") + """
 SELECT count(*) AS n,
        CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS pearson,
        CASE WHEN count(*) >= 2 AND stddev_pop(rx) * stddev_pop(ry) > 0 THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS spearman
 FROM r"""
_CM = ["state_unemployment_rate", "a_median", "a_mean", "total_labor_force"]
STATEMENTS["wage_correlation_matrix"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE) + " " + _unpivot(
    "complete", [f"'{a}' AS column_a, '{b}' AS column_b, CASE WHEN count(*) >= 2 AND stddev_pop({a}) * stddev_pop({b}) > 0 "
                 f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS pearson"
                 for a in _CM for b in _CM])
STATEMENTS["rate_histogram"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE, """
b AS (SELECT min(state_unemployment_rate) AS lo, max(state_unemployment_rate) AS hi,
             (max(state_unemployment_rate) - min(state_unemployment_rate)) / 30.0 AS w FROM complete),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30), b WHERE b.w > 0 OR range = 0),
counted AS (SELECT CASE WHEN w > 0 THEN CAST(least(29, floor((state_unemployment_rate - lo) / w)) AS INTEGER) ELSE 0 END AS bin,
            count(*) AS c FROM complete, b GROUP BY 1)""") + """
 SELECT g.bin, b.lo + g.bin * b.w AS lower, b.lo + (g.bin + 1) * b.w AS upper, coalesce(c.c, 0) AS count
 FROM grid g CROSS JOIN b LEFT JOIN counted c ON g.bin = c.bin"""
STATEMENTS["rate_density"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE, """
s AS (SELECT count(*) AS n, min(state_unemployment_rate) AS lo, max(state_unemployment_rate) AS hi,
             stddev_samp(state_unemployment_rate) * pow(count(*), -0.2) AS h FROM complete),
grid AS (SELECT CAST(range AS INTEGER) AS point, s.lo + range * (s.hi - s.lo) / 199.0 AS x FROM range(200), s)""") + """
 SELECT g.point, g.x,
        CASE WHEN s.h > 0 THEN sum(exp(-0.5 * pow((g.x - c.state_unemployment_rate) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) END AS density
 FROM grid g CROSS JOIN s CROSS JOIN complete c GROUP BY g.point, g.x, s.h, s.n"""
STATEMENTS["wage_rate_scatter"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE) + \
    " SELECT a_median, state_unemployment_rate FROM complete"
_GROUPS = """
mg AS (SELECT substr(occ_code, 1, 2) AS major_group, * FROM integrated WHERE regexp_matches(occ_code, '^[0-9]{2}-[0-9]{4}')),
freq AS (SELECT major_group, count(*) AS row_count,
                CAST(row_number() OVER (ORDER BY count(*) DESC, major_group) AS INTEGER) AS rank
         FROM mg GROUP BY major_group)"""
STATEMENTS["major_group_frequencies"] = _with(COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE, _GROUPS) + \
    " SELECT * FROM freq"
STATEMENTS["top_major_group_wage_boxes"] = _with(
    COUNTY_CTE, WAGES_CTE, INTEGRATED_CTE, _GROUPS,
    "top AS (SELECT mg.* FROM mg JOIN freq USING (major_group) WHERE freq.rank <= 10)",
    _box("top", "a_median", "major_group")) + """
 SELECT f.major_group, f.row_count AS n_rows, coalesce(b.n_values, 0) AS n_values, b.q1, b.median, b.q3,
        b.whisker_low, b.whisker_high, b.outlier_count
 FROM freq f LEFT JOIN box b USING (major_group) WHERE f.rank <= 10"""
STATEMENTS["years_present"] = _with(COUNTY_CTE, WAGES_CTE, PERSONS_CTE, COST_CTE, PRICE_CTE) + """
 SELECT 'persons' AS dataset, year, count(*) AS rows FROM cleaned GROUP BY year
 UNION ALL SELECT 'county', year, count(*) FROM county GROUP BY year
 UNION ALL SELECT 'wages', year, count(*) FROM wages WHERE year IS NOT NULL GROUP BY year
 UNION ALL SELECT 'wage_growth', year, count(*) FROM growth GROUP BY year
 UNION ALL SELECT 'inflation', year, count(*) FROM inflation WHERE year IS NOT NULL GROUP BY year"""

_ST = "lpad(CAST(st AS VARCHAR), CAST(greatest(length(CAST(st AS VARCHAR)), 2) AS INTEGER), '0')"
STATEMENTS["highest_unemployment_counties"] = _with(COUNTY_CTE) + """
 SELECT CAST(row_number() OVER (ORDER BY unemployment_rate DESC, fips) AS INTEGER) AS rank, * FROM (
   SELECT year, fips, min(county_name) AS county_name, 100.0 * sum(unemployed) / sum(labor_force) AS unemployment_rate
   FROM (SELECT DISTINCT * FROM county) WHERE year = (SELECT max(year) FROM county)
     AND fips IS NOT NULL AND unemployed IS NOT NULL AND labor_force > 0 GROUP BY year, fips)
 ORDER BY rank LIMIT 10"""
STATEMENTS["state_rate_trend"] = _with(COUNTY_CTE, COST_CTE, PRICE_CTE) + """,
 macro AS (SELECT g.year, avg(g.eci_pct_change - i.annual_inflation_pct) AS growth
           FROM growth g JOIN inflation i ON g.year = i.year AND i.category = 'All items' GROUP BY g.year)
 SELECT s.year, s.state_fips, s.state_unemployment_rate,
        s.state_unemployment_rate - b.state_unemployment_rate AS rate_change, m.growth AS real_wage_growth,
        m.growth - mb.growth AS real_wage_growth_change
 FROM state s LEFT JOIN state b ON b.state_fips = s.state_fips AND b.year = s.year - 1
 LEFT JOIN macro m ON m.year = s.year LEFT JOIN macro mb ON mb.year = s.year - 1"""
STATEMENTS["occupation_real_wage_growth"] = _with(WAGES_CTE, PRICE_CTE) + """,
 yearly AS (SELECT year, state_fips, occ_code, avg(a_median) AS a_median FROM wages
            WHERE occ_code IS NOT NULL AND a_median IS NOT NULL GROUP BY ALL),
 cpi AS (SELECT year, avg(annual_inflation_pct) AS pct FROM inflation WHERE category = 'All items' GROUP BY year)
 SELECT y.year, y.state_fips, y.occ_code, y.a_median, 100 * (y.a_median - b.a_median) / b.a_median AS nominal_growth_pct,
        pct AS cpi_inflation_pct, 100 * (y.a_median - b.a_median) / b.a_median - pct AS real_wage_growth
 FROM yearly y JOIN yearly b ON b.state_fips = y.state_fips AND b.occ_code = y.occ_code AND b.year = y.year - 1
 LEFT JOIN cpi ON cpi.year = y.year WHERE b.a_median > 0"""
STATEMENTS["occupation_group_outcomes"] = _with(PERSONS_CTE, WAGES_CTE) + f""",
 people AS (SELECT year, {_ST} AS state_fips, left({_strip('socp')}, 2) AS major_group, esr FROM cleaned
            WHERE esr BETWEEN 1 AND 5 AND regexp_matches({_strip('socp')}, '^[0-9][0-9]'))
 SELECT year, state_fips, major_group, count(*) AS labor_force, count(*) FILTER (WHERE esr = 3) AS unemployed,
        100.0 * count(*) FILTER (WHERE esr = 3) / count(*) AS unemployment_rate,
        (SELECT avg(a_median) FROM wages w WHERE w.year = people.year AND w.state_fips = people.state_fips
           AND w.occ_code = people.major_group || '-0000') AS a_median
 FROM people GROUP BY year, state_fips, major_group"""
STATEMENTS["education_gap_by_state"] = _with(PERSONS_CTE) + f""",
 parts AS (SELECT year, {_ST} AS state_fips, schl >= 21 AS degree, count(*) AS n,
                  100.0 * count(*) FILTER (WHERE esr = 3) / count(*) AS rate, quantile_disc(wagp, 0.5) AS wage
           FROM cleaned WHERE esr BETWEEN 1 AND 5 GROUP BY ALL)
 SELECT year, state_fips, coalesce(d.n, 0) AS persons_degree, coalesce(o.n, 0) AS persons_other,
        d.rate AS rate_degree, o.rate AS rate_other, o.rate - d.rate AS rate_gap,
        d.wage AS wage_degree, o.wage AS wage_other, d.wage - o.wage AS wage_gap
 FROM (SELECT * FROM parts WHERE degree) d FULL JOIN (SELECT * FROM parts WHERE NOT degree) o USING (year, state_fips)"""
STATEMENTS["income_inequality_by_state"] = _with(COUNTY_CTE, PERSONS_CTE) + f""",
 ordered AS (SELECT year, {_ST} AS state_fips, pincp, count(*) OVER (PARTITION BY year, st) AS n,
                    row_number() OVER (PARTITION BY year, st ORDER BY pincp) AS place FROM cleaned),
 summed AS (SELECT year, state_fips, count(*) AS persons, CAST(sum(pincp) AS BIGINT) AS total_income,
                   sum(CAST(pincp AS DOUBLE) * (2 * place - n - 1)) AS differences,
                   sum(CASE WHEN place > n - ceil(n / 10.0) THEN pincp ELSE 0 END) AS top FROM ordered GROUP BY ALL)
 SELECT year, state_fips, persons, total_income,
        CASE WHEN total_income > 0 THEN differences / (CAST(persons AS DOUBLE) * total_income) END AS gini,
        CASE WHEN total_income > 0 THEN 100.0 * top / total_income END AS top_tenth_share, state_unemployment_rate
 FROM summed LEFT JOIN state USING (year, state_fips)"""
STATEMENTS["unemployment_gap_decomposition"] = _with(PERSONS_CTE) + f""",
 people AS (SELECT year, {_ST} AS state_fips, CAST(esr = 3 AS INTEGER) * 100.0 AS jobless, unnest([
              {{'factor': 'education', 'value': CAST(schl AS VARCHAR)}}, {{'factor': 'age', 'value': coalesce(CAST(agep AS VARCHAR), '')}},
              {{'factor': 'occupation', 'value': regexp_extract({_strip('socp')}, '^[0-9][0-9]')}}], recursive := true)
            FROM cleaned WHERE esr BETWEEN 1 AND 5),
 states AS (SELECT year, state_fips, factor, count(*) AS total, avg(jobless) AS rate FROM people GROUP BY ALL),
 nation AS (SELECT year, factor, count(*) AS total, avg(jobless) AS rate FROM people GROUP BY ALL),
 within_nation AS (SELECT year, factor, value, count(*) / any_value(t.total) AS n, avg(jobless) AS big_n
                   FROM people JOIN nation t USING (year, factor) GROUP BY ALL),
 within_state AS (SELECT year, state_fips, factor, value, count(*) AS persons, avg(jobless) AS rate FROM people GROUP BY ALL),
 pairs AS (SELECT s.year, s.state_fips, s.factor, s.rate - t.rate AS gap, coalesce(w.persons, 0) / s.total AS s, g.n,
                  coalesce(w.rate, g.big_n) AS big_s, g.big_n
           FROM states s JOIN nation t USING (year, factor) JOIN within_nation g USING (year, factor)
           LEFT JOIN within_state w ON w.year = s.year AND w.state_fips = s.state_fips AND w.factor = s.factor AND w.value = g.value)
 SELECT year, state_fips, factor, any_value(gap) AS gap, sum((s - n) * (big_s + big_n) / 2) AS mix_effect,
        sum((big_s - big_n) * (s + n) / 2) AS rate_effect FROM pairs GROUP BY year, state_fips, factor"""
_MEASURES = {
    "population": "sum(w)", "mean_wage": "sum(w * wage) / nullif(sum(w), 0)",
    "unemployment_rate": "100.0 * sum(w * jobless) / nullif(sum(w * force), 0)",
    "rate_degree": "100.0 * sum(w * jobless * degree) / nullif(sum(w * force * degree), 0)",
    "rate_other": "100.0 * sum(w * jobless * (1 - degree)) / nullif(sum(w * force * (1 - degree)), 0)"}
_MEASURES["rate_gap"] = f"{_MEASURES['rate_other']} - {_MEASURES['rate_degree']}"
STATEMENTS["weighted_state_estimates"] = f"""
 WITH people AS (SELECT DISTINCT * FROM weighted_persons
                 WHERE year <> 2020 AND st IS NOT NULL AND schl IS NOT NULL AND esr IS NOT NULL),
 weights AS (SELECT year, {_ST} AS state_fips, CAST(coalesce(wagp, 0) AS DOUBLE) AS wage, CAST(esr BETWEEN 1 AND 5 AS INTEGER) AS force,
                    CAST(esr = 3 AS INTEGER) AS jobless, CAST(schl >= 21 AS INTEGER) AS degree,
                    unnest(list_prepend(pwgtp, repwgts)) AS w, unnest(range(81)) AS i FROM people),
 figures AS ({" UNION ALL ".join(f"SELECT year, state_fips, i, '{m}' AS measure, CAST({e} AS DOUBLE) AS value FROM weights GROUP BY year, state_fips, i"
                                 for m, e in _MEASURES.items())})
 SELECT e.year, e.state_fips, e.measure, any_value(e.value) AS estimate,
        CASE WHEN count(r.value - e.value) = 80 THEN sqrt(4 / 80.0 * sum(pow(r.value - e.value, 2))) END AS standard_error
 FROM figures e JOIN figures r ON r.year = e.year AND r.state_fips = e.state_fips AND r.measure = e.measure AND r.i > 0
 WHERE e.i = 0 GROUP BY e.year, e.state_fips, e.measure"""
STATEMENTS["person_occupation_wages"] = _with(WAGES_CTE) + f""",
 people AS (SELECT DISTINCT serialno, sporder, year, st, schl, socp, wagp, {_ST} AS state_fips, upper({_strip('socp')}) AS code
            FROM weighted_persons WHERE year <> 2020 AND esr IN (1, 2)),
 paid AS (SELECT year, state_fips, occ_code, replace(occ_code, '-', '') AS digits, a_median FROM wages52
          WHERE occ_code IS NOT NULL AND a_median IS NOT NULL),
 codes AS (SELECT DISTINCT year, state_fips, code FROM people),
 exact AS (SELECT c.year, c.state_fips, c.code, avg(a_median) AS wage FROM codes c JOIN paid p
           ON p.year = c.year AND p.state_fips = c.state_fips AND (p.digits = c.code OR regexp_matches(c.code, '^[0-9X]+$')
           AND regexp_full_match(p.digits, replace(regexp_replace(c.code, 'X$', '[1-9]'), 'X', '[0-9]'))) GROUP BY ALL),
 grouped AS (SELECT year, state_fips, left(occ_code, 2) AS major, avg(a_median) AS wage FROM paid
             WHERE regexp_full_match(occ_code, '[0-9][0-9]-0000') GROUP BY ALL)
 SELECT serialno, sporder, p.year, st, schl, socp, wagp,
        CASE WHEN e.wage IS NOT NULL THEN 'occupation' WHEN g.wage IS NOT NULL THEN 'group' END AS match,
        coalesce(e.wage, g.wage) AS occupation_wage
 FROM people p LEFT JOIN exact e ON e.year = p.year AND e.state_fips = p.state_fips AND e.code = p.code
 LEFT JOIN grouped g ON g.year = p.year AND g.state_fips = p.state_fips AND g.major = left(p.code, 2)"""
