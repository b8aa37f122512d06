"""Reference SQL of the insight jobs, for DuckDB over the same tables (see :mod:`geoenrich.plans.expected_sql`)."""

from __future__ import annotations

from geoenrich.operators.profile import CATEGORY_MEASURES
from geoenrich.plans.expected_sql import (
    AREA_PENETRATION_SQL,
    ESTIMATE_AGE_SEX_SQL,
    GEOCODE_CUSTOMERS_FIRST_MATCH_SQL,
    UNMATCHED_ADDRESS_SUMMARY_SQL,
    _PROFILE_MEASURES,
    _fold_first_name,
    _fold_place,
    _repair,
)

MEASURES = _PROFILE_MEASURES.split(", ")

FIND_MISSPELT_TOWNS_SQL = f"""WITH open AS ({UNMATCHED_ADDRESS_SUMMARY_SQL}),
towns AS (SELECT DISTINCT nom_de_la_commune, {_repair('code_commune_insee')} AS c_insee FROM refcp)
SELECT cp, ville, customers, nom_de_la_commune, c_insee,
       levenshtein({_fold_place('ville', '')}, {_fold_place('nom_de_la_commune', '')})::INTEGER AS distance
FROM open, towns WHERE ville IS NOT NULL AND distance <= 2"""


def _summed_up(measure: str) -> str:
    if measure not in CATEGORY_MEASURES:
        return f"sum({measure})::DOUBLE / nullif(count({measure}), 0) AS {measure}"
    return f"(SELECT v FROM unnest({measure}s) t(v) WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)::DOUBLE AS {measure}"


def _level(length: int) -> str:
    lists = ", ".join(f"list({m}) AS {m}s" if m in CATEGORY_MEASURES else _summed_up(m) for m in MEASURES)
    return f"""SELECT code, {', '.join(_summed_up(m) if m in CATEGORY_MEASURES else m for m in MEASURES)} FROM (
      SELECT left(CASE WHEN length(codgeo) = 8 THEN '0' || codgeo ELSE codgeo END, {length}) AS code, {lists} FROM areas GROUP BY 1)"""


COMPLETE_AREA_PROFILE_SQL = f"""WITH geo AS ({GEOCODE_CUSTOMERS_FIRST_MATCH_SQL}),
areas AS (SELECT * FROM maj_2014_references_maj_2014_references QUALIFY row_number() OVER (PARTITION BY codgeo ORDER BY id) = 1),
commune AS ({_level(5)}), departement AS ({_level(2)})
SELECT geo.id, geo.codgeo,
  {', '.join(f"CASE WHEN geo.c_insee IS NOT NULL THEN coalesce(a.{m}::DOUBLE, c.{m}, d.{m}) END AS {m}" for m in MEASURES)},
  {', '.join(f'''CASE WHEN geo.c_insee IS NULL THEN NULL WHEN a.{m} IS NOT NULL THEN 1 WHEN c.{m} IS NOT NULL THEN 2
    WHEN d.{m} IS NOT NULL THEN 3 END AS niveau_{m}''' for m in MEASURES)}
FROM geo LEFT JOIN areas a ON a.codgeo = geo.codgeo
LEFT JOIN commune c ON c.code = geo.c_insee LEFT JOIN departement d ON d.code = left(geo.c_insee, 2)"""

TOWN_MEAN_AGE_BY_EVIDENCE_SQL = f"""WITH aged AS (SELECT ville, e_age FROM ({ESTIMATE_AGE_SEX_SQL}) WHERE ville IS NOT NULL AND e_age IS NOT NULL),
towns AS (SELECT ville, count(*) AS n, avg(e_age) AS own, var_pop(e_age) * count(*) AS spread FROM aged GROUP BY 1),
sums AS (
  SELECT sum(n) AS total, count(*) AS k, sum(n * own) / sum(n) AS mean, sum(spread) / nullif(sum(n) - count(*), 0) AS w, sum(n * n) AS squares FROM towns
), spreads AS (
  SELECT any_value(mean) AS mean, any_value(k) AS k, any_value(total) AS total, any_value(w) AS w,
    greatest((sum(n * (own - mean) ** 2) - (any_value(k) - 1) * any_value(w)) / nullif(any_value(total) - any_value(squares) / any_value(total), 0), 0) AS b
  FROM towns, sums
)
SELECT ville, n AS customers, own AS age_moyen,
  CASE WHEN k = 1 OR k = total OR (b = 0 AND w = 0) THEN 1.0 ELSE b / (b + w / n) END AS poids, mean + poids * (own - mean) AS age_ajuste
FROM towns, spreads"""


def _audited(table: str, key: str, unreachable: str) -> str:
    return f"""SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS rows, coalesce(sum(n - 1), 0)::BIGINT AS repeated,
  count(*) FILTER (kinds > 1) AS conflicting, coalesce(sum(lost), 0)::BIGINT AS unreachable
FROM (SELECT {key} AS k, count(*) AS n, count(DISTINCT t) AS kinds, count(*) FILTER ({unreachable}) AS lost
  FROM (SELECT * EXCLUDE (id) FROM {table}) t GROUP BY 1)"""


_REACHABLE = f"""SELECT {_repair('code_commune_insee')} || '0000' FROM refcp UNION ALL
  SELECT depcom || right(code_iris, 4) FROM ref_iris_geo2024 WHERE depcom IN (SELECT {_repair('code_commune_insee')} FROM refcp)"""

AUDIT_REFERENCE_TABLES_SQL = "\nUNION ALL\n".join(
    (
        _audited("refcp", f"row(code_postal, {_fold_place('nom_de_la_commune', 'none')})", "false"),
        _audited(
            "ref_iris_geo2024", f"row(depcom, {_fold_place('lib_iris', '')})",
            f"depcom NOT IN (SELECT {_repair('code_commune_insee')} FROM refcp)",
        ),
        _audited("tbrefgeo", "codgeo", f"codgeo NOT IN ({_REACHABLE})"),
        _audited("table_prenoms_table_prenoms", "lower(prenom)", f"{_fold_first_name('lower(prenom)')} <> lower(prenom)"),
        _audited("maj_2014_references_maj_2014_references", "codgeo", f"codgeo NOT IN ({_REACHABLE})"),
    )
)

_SIMILAR_BY = ("rev", "tx_seul", "tx_fammono", "tx_coupaenf", "c_indice_qualite_formation", "c_indice_qualite_logement")

FIND_PROSPECT_AREAS_SQL = f"""WITH profile AS (
  SELECT * FROM maj_2014_references_maj_2014_references QUALIFY row_number() OVER (PARTITION BY codgeo ORDER BY id) = 1
), areas AS (
  SELECT a.*, {', '.join(f"p.{m}::DOUBLE AS {m}" for m in _SIMILAR_BY)} FROM ({AREA_PENETRATION_SQL}) a JOIN profile p ON p.codgeo = a.codgeo
  WHERE per_1000 IS NOT NULL AND {' AND '.join(f"p.{m} IS NOT NULL" for m in _SIMILAR_BY)}
), scaled AS (
  SELECT codgeo, per_1000, {', '.join(f"CASE WHEN max({m}) OVER () > min({m}) OVER () THEN ({m} - avg({m}) OVER ()) / stddev_pop({m}) OVER () ELSE 0 END AS {m}" for m in _SIMILAR_BY)}
  FROM areas
), peers AS (
  SELECT a.codgeo, b.per_1000 FROM scaled a JOIN scaled b ON a.codgeo <> b.codgeo
  QUALIFY row_number() OVER (PARTITION BY a.codgeo ORDER BY {' + '.join(f"(a.{m} - b.{m}) ** 2" for m in _SIMILAR_BY)}, b.codgeo) <= 20
), usual AS (SELECT codgeo, avg(per_1000) AS rate FROM peers GROUP BY 1)
SELECT a.codgeo, residents, customers, rate * residents / 1000 AS attendu, rate * residents / 1000 - customers AS manque
FROM areas a LEFT JOIN usual u ON u.codgeo = a.codgeo"""
