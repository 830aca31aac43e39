"""Common table expressions for the reference SQL of the jobs.

The reference SQL states what a job returns in plain SQL over the tables
``ratings``, ``movies``, ``rating_lines`` and ``movie_lines``; tests run it
in DuckDB and compare it with the Spark result.
"""

# Usable ratings with the fixed fold of each row.
FOLDED_RATINGS_CTE = r"""
r0 AS (
  SELECT user_id, movie_id, rating, ts,
         CASE WHEN ts % 50 < 5 THEN 'validation'
              WHEN ts % 50 < 14 THEN 'test'
              ELSE 'train' END AS fold
  FROM ratings
  WHERE rating IS NOT NULL AND ts IS NOT NULL)"""

# Per movie: release year and cleaned, sorted, distinct genre tags.
MOVIE_ATTRIBUTES_CTE = r"""
m0 AS (
  SELECT movie_id, title, genres,
         CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS year_released,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(genres, '|'),
             lambda g: CASE WHEN replace(regexp_replace(g, '^\s+|\s+$', '', 'g'), '-', '') = '(no genres listed)'
                       THEN 'NoGenre'
                       ELSE replace(regexp_replace(g, '^\s+|\s+$', '', 'g'), '-', '') END),
           lambda g: g <> ''))) AS tags
  FROM movies),
m AS (
  SELECT movie_id, title, genres, year_released, tags, array_to_string(tags, '|') AS tagset
  FROM m0)"""

# UTC calendar year of epoch seconds ``ts`` (an expression over column ts).
UTC_YEAR_EXPR = "CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER)"

# Usable ratings with fold, release year, movie age and genre-set key.
FOLDED_FEATURES_CTE = (
    FOLDED_RATINGS_CTE
    + ","
    + MOVIE_ATTRIBUTES_CTE
    + r""",
r AS (
  SELECT r0.user_id, r0.movie_id, r0.rating, r0.ts, r0.fold, m.year_released, m.tagset,
         CAST("""
    + UTC_YEAR_EXPR.replace("ts", "r0.ts")
    + r""" - m.year_released AS INTEGER) AS year_diff
  FROM r0 LEFT JOIN m ON r0.movie_id = m.movie_id),
mu AS (SELECT avg(rating) AS mu FROM r WHERE fold = 'train')"""
)

# The 41 shrinkage penalties 0, 0.25, ..., 10.
PENALTY_GRID_CTE = "grid AS (SELECT CAST(range AS DOUBLE) / 4 AS penalty FROM range(41))"
