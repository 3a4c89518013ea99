"""Reference SQL (DuckDB dialect) for the quality-analysis queries.

Each constant computes, over a view ``metrics_export``, what the query of the
same name in ``folio.plans.analysis`` returns. The histogram and density
rules are those of ``folio.operators.distributions``, written out directly:
exact quartiles with ``quantile_cont``, bins by ``range``, and the kernel
summed over every value.
"""

from __future__ import annotations

METRIC_COLUMNS = (
    "file_name, character_count, predicted_word_accuracy, suspicious_character_count, "
    "word_count, suspicious_word_count, width, height, xdpi, ydpi"
)

# Fine and suspicious word percentages; 0 when undefined.
_PROPORTIONS = """
    CASE WHEN word_count IS NULL OR word_count = 0 OR suspicious_word_count IS NULL THEN 0.0
         ELSE (word_count - suspicious_word_count)::DOUBLE / word_count * 100 END AS fine_pct,
    CASE WHEN word_count IS NULL OR word_count = 0 OR suspicious_word_count IS NULL THEN 0.0
         ELSE suspicious_word_count::DOUBLE / word_count * 100 END AS suspicious_pct
"""


def _histogram(values: str) -> str:
    # values: a query of (series, x) with x a finite double.
    return f"""
v AS ({values}),
s AS (SELECT series, count(*) AS n, min(x) AS lo_x, max(x) AS hi_x,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY series),
p AS (SELECT series, n,
             CASE WHEN lo_x = hi_x THEN lo_x - 0.5 ELSE lo_x END AS a,
             CASE WHEN lo_x = hi_x THEN hi_x + 0.5 ELSE hi_x END AS b,
             greatest(1, CASE WHEN n < 2 THEN 1
                  WHEN 2 * (q3 - q1) / pow(n, 1.0 / 3.0) > 0
                       THEN least(50, ceil((hi_x - lo_x) / (2 * (q3 - q1) / pow(n, 1.0 / 3.0))))
                  ELSE least(50, floor(sqrt(n))) END)::INTEGER AS k
      FROM s),
bins AS (SELECT series, n, a, b, k, unnest(range(k)) AS bin FROM p),
filled AS (SELECT v.series, least(floor((x - a) * k / (b - a)), k - 1)::INTEGER AS bin, count(*) AS c
           FROM v JOIN p USING (series) GROUP BY ALL),
hist AS (SELECT bins.series, bins.bin::INTEGER AS bin,
                a + bins.bin * (b - a) / k AS lo, a + (bins.bin + 1) * (b - a) / k AS hi,
                coalesce(c, 0)::BIGINT AS count, n
         FROM bins LEFT JOIN filled USING (series, bin))"""


def _density() -> str:
    return """
st AS (SELECT series, count(*) AS n, min(x) AS lo_x, max(x) AS hi_x, stddev_samp(x) AS sd
       FROM v GROUP BY series HAVING count(*) >= 2 AND stddev_samp(x) > 0),
gp AS (SELECT series, n, sd * pow(n, -0.2) AS h, lo_x, hi_x, unnest(range(100)) AS point FROM st),
grid AS (SELECT series, n, h, point,
                (lo_x - 3 * h) + point * ((hi_x + 3 * h) - (lo_x - 3 * h)) / 99 AS g FROM gp),
curve AS (SELECT grid.series, point::INTEGER AS point, g AS x,
                 sum(exp(-((g - x) / h) * ((g - x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
          FROM grid JOIN v USING (series) GROUP BY grid.series, point, g, n, h)"""


def _long_form() -> str:
    return """
SELECT series, 'histogram' AS kind, bin AS position, (lo + hi) / 2 AS x, count / (n * (hi - lo)) AS density FROM hist
UNION ALL
SELECT series, 'curve' AS kind, point AS position, x, density FROM curve"""


ACCURACY_VALUES = """SELECT 'predicted_word_accuracy' AS series, round(predicted_word_accuracy, 1) AS x
    FROM metrics_export WHERE predicted_word_accuracy IS NOT NULL AND NOT isnan(predicted_word_accuracy)"""

WORD_COUNT_VALUES = """SELECT 'All' AS series, word_count::DOUBLE AS x FROM metrics_export WHERE word_count IS NOT NULL
    UNION ALL
    SELECT 'Suspicious', suspicious_word_count::DOUBLE FROM metrics_export WHERE suspicious_word_count IS NOT NULL"""

WORD_PROPORTION_VALUES = f"""SELECT 'Fine' AS series, fine_pct AS x FROM (SELECT {_PROPORTIONS} FROM metrics_export)
    UNION ALL
    SELECT 'Suspicious', suspicious_pct FROM (SELECT {_PROPORTIONS} FROM metrics_export)"""

EXPORT_WITHOUT_INDEX = f"SELECT {METRIC_COLUMNS} FROM metrics_export"

FIRST_FIVE_BY_FILE_NAME = f"""SELECT {METRIC_COLUMNS} FROM metrics_export
    ORDER BY file_name COLLATE "C", _c0 LIMIT 5"""

DISTINCT_METRIC_ROWS = f"SELECT DISTINCT {METRIC_COLUMNS} FROM metrics_export"

WORD_PROPORTIONS = f"""SELECT _c0, file_name, word_count, suspicious_word_count, {_PROPORTIONS}
    FROM metrics_export"""

ACCURACY_HISTOGRAM = f"""WITH {_histogram(ACCURACY_VALUES)}
SELECT series, bin, lo, hi, count, count / (n * (hi - lo)) AS density FROM hist"""

ACCURACY_DENSITY = f"""WITH {_histogram(ACCURACY_VALUES)}, {_density()}
SELECT series, point, x, density FROM curve"""

WORD_COUNT_DISTRIBUTION = f"WITH {_histogram(WORD_COUNT_VALUES)}, {_density()} {_long_form()}"

WORD_PROPORTION_DISTRIBUTION = f"WITH {_histogram(WORD_PROPORTION_VALUES)}, {_density()} {_long_form()}"

QUALITY_FIGURES = f"""
SELECT 'accuracy' AS figure, * FROM (WITH {_histogram(ACCURACY_VALUES)}, {_density()} {_long_form()})
UNION ALL
SELECT 'word_count' AS figure, * FROM ({WORD_COUNT_DISTRIBUTION})
UNION ALL
SELECT 'word_proportion' AS figure, * FROM ({WORD_PROPORTION_DISTRIBUTION})"""
