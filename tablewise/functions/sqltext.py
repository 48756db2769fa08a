"""SQL text fragments for the reference SQL kept beside each analysis.

Each analysis module states its result a second time as plain SQL over
tables named like the raw inputs (DuckDB dialect, exact integer
arithmetic), and the test suite checks the DataFrame plan against it.
These helpers spell the shared cleaning rules once, so that every
statement reads the same way.
"""

from __future__ import annotations


def missing(c: str) -> str:
    """SQL test: NULL, or trimmed empty or 'null' in any case."""
    return f"({c} IS NULL OR lower(trim({c})) IN ('', 'null'))"


def rounded(num: str, den: str, places: int = 2) -> str:
    """SQL for num/den rounded half away from zero to ``places``, as DOUBLE.

    Uses integer division only: sign(n) * floor((2*10^p*|n| + d) / (2d)).
    """
    k = 10**places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * ((2 * {k} * abs({n}) + {d}) // (2 * {d})) AS DOUBLE) / {k} END)"
    )


# Cleaned courier rows (typed pickup, distance, duration; '' cancellation
# when missing).  Distance is taken in thousandths from the leading number
# and rounded half up to hundredths with integers only.
CLEAN_RUNS = rf"""
clean_runs AS (
  SELECT order_id, runner_id,
    CASE WHEN regexp_matches(tp, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN try_strptime(tp, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    CASE WHEN {missing('distance')} OR NOT regexp_matches(td, '^[0-9]') THEN CAST(0 AS DECIMAL(6,2))
         WHEN (milli + 5) // 10 <= 999999
         THEN CAST(CAST((milli + 5) // 1000 AS VARCHAR) || '.' || lpad(CAST(((milli + 5) // 10) % 100 AS VARCHAR), 2, '0') AS DECIMAL(6,2))
    END AS distance,
    CASE WHEN {missing('duration')} OR regexp_extract(tu, '^([0-9]+)', 1) = '' THEN 0
         ELSE TRY_CAST(regexp_extract(tu, '^([0-9]+)', 1) AS INTEGER) END AS duration,
    CASE WHEN {missing('cancellation')} THEN '' ELSE cancellation END AS cancellation
  FROM (
    SELECT *, trim(pickup_time) AS tp, trim(distance) AS td, trim(duration) AS tu,
      TRY_CAST(regexp_extract(trim(distance), '^([0-9]+)', 1)
               || rpad(substr(regexp_extract(trim(distance), '^[0-9]+\.([0-9]+)', 1), 1, 3), 3, '0') AS HUGEINT) AS milli
    FROM runner_orders
  )
)"""

# Speeds in units of 1e-12 km/h, floored; a mean of them rounds half up to
# 2 places with rounded(sum(SPEED_E12), count(SPEED_E12) * 10**12).
SPEED_E12 = "(CASE WHEN duration <> 0 THEN CAST(distance * 100 AS HUGEINT) * 600000000000 // duration END)"

# Pizza rows with both lists '' when missing.
CLEAN_ITEMS = f"""
clean_items AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN {missing('exclusions')} THEN '' ELSE exclusions END AS exclusions,
    CASE WHEN {missing('extras')} THEN '' ELSE extras END AS extras,
    order_time
  FROM customer_orders
)"""

# Each pizza row with each delivered courier row of its order.
DELIVERED_PAIRS = f"""
delivered_pairs AS (
  SELECT c.*, r.runner_id
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE {missing('r.cancellation')}
)"""


def id_rows(table: str, list_col: str, keep: str = "") -> str:
    """SQL rows (…keep, pos, id) for the digit pieces of ``list_col``."""
    extra = f"{keep}, " if keep else ""
    return f"""(
  SELECT {extra}pos, CAST(piece AS INTEGER) AS id FROM (
    SELECT {extra}generate_subscripts(string_split({list_col}, ','), 1) AS pos,
           trim(unnest(string_split({list_col}, ','))) AS piece
    FROM {table} WHERE {list_col} IS NOT NULL
  ) WHERE regexp_matches(piece, '^[0-9]+$') AND TRY_CAST(piece AS INTEGER) IS NOT NULL
)"""
