"""Reference SQL stating what the named jobs return, for DuckDB over the same tables.

Each constant is one query over views named like the stored tables
(``true_table_entree``, ``refcp``, ...). Tests run them in DuckDB and compare
the rows with the Spark jobs. The text folding is spelled out with the same
letter map as :mod:`geoenrich.functions.text`, since DuckDB's accent
stripping leaves ligatures and stroked letters alone.
"""

from __future__ import annotations

from geoenrich.functions.people import AGE_BAND_MIDPOINTS, FIRST_BIRTH_YEAR, LAST_BIRTH_YEAR
from geoenrich.functions.text import MULTI_LETTER, TRANSLATE_FROM, TRANSLATE_TO

AS_OF_YEAR = 2023
REPORT_YEAR = 2023


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _translit(expr: str) -> str:
    out = expr
    for src, dst in MULTI_LETTER:
        out = f"replace({out}, {_q(src)}, {_q(dst)})"
    return f"translate({out}, {_q(TRANSLATE_FROM)}, {_q(TRANSLATE_TO)})"


def _fold_place(expr: str, null_key: str) -> str:
    return f"coalesce({_translit(f'replace(lower({expr}), {_q(chr(45))}, {_q(chr(32))})')}, {_q(null_key)})"


def _fold_first_name(expr: str) -> str:
    return f"lower({_translit(expr)})"


def _repair(expr: str) -> str:
    return f"CASE WHEN length({expr}) = 4 THEN '0' || {expr} ELSE {expr} END"


_AREA_AGE = "({num}) / nullif({den}, 0)".format(
    num=" + ".join(f"CAST({c} AS DOUBLE) * {m}" for c, m in AGE_BAND_MIDPOINTS),
    den=" + ".join(f"CAST({c} AS DOUBLE)" for c, _ in AGE_BAND_MIDPOINTS),
)


def _name_age(weighted: bool) -> str:
    years = range(FIRST_BIRTH_YEAR, LAST_BIRTH_YEAR + 1)
    if weighted:
        num = " + ".join(f"CASE WHEN n{y} > 0 THEN CAST(n{y} AS DOUBLE) * {AS_OF_YEAR - y} ELSE 0 END" for y in years)
        den = " + ".join(f"CASE WHEN n{y} > 0 THEN CAST(n{y} AS DOUBLE) ELSE 0 END" for y in years)
    else:
        num = " + ".join(f"CASE WHEN n{y} > 0 THEN {AS_OF_YEAR - y} ELSE 0 END" for y in years)
        den = " + ".join(f"CASE WHEN n{y} > 0 THEN 1 ELSE 0 END" for y in years)
    return f"CAST(({num}) AS DOUBLE) / nullif(({den}), 0)"


# Unicode white space, as Python's str.split() sees it, for full-name tokens.
_TOKEN = r"[^\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

_GEO_OUT = "civilite, prenom, nom, lieu_dit, cp, ville, id_client"
_GEO_CODES = "code_postal, nom_de_la_commune, c_insee, c_iris, c_qualite_iris, codgeo"


def _geo_ctes(source: str = "true_table_entree", dedupe: bool = False) -> str:
    """CTEs ending in ``geo``: every source column, the matched codes and the derived codes."""
    pc_pick = "QUALIFY row_number() OVER (PARTITION BY code_postal, pk ORDER BY refcp_id) = 1" if dedupe else ""
    ir_pick = "QUALIFY row_number() OVER (PARTITION BY depcom, ik ORDER BY iris_id) = 1" if dedupe else ""
    return f"""
src AS (
  SELECT *, {_fold_place('ville', 'none')} AS vk, {_fold_place('lieu_dit', '')} AS lk FROM {source}
),
pc AS (
  SELECT id AS refcp_id, code_postal, nom_de_la_commune, {_repair('code_commune_insee')} AS c_insee,
         {_fold_place('nom_de_la_commune', 'none')} AS pk
  FROM refcp {pc_pick}
),
ir AS (
  SELECT id AS iris_id, depcom, code_iris, {_fold_place('lib_iris', '')} AS ik
  FROM ref_iris_geo2024 {ir_pick}
),
m1 AS (
  SELECT src.*, pc.refcp_id, pc.code_postal, pc.nom_de_la_commune, pc.c_insee
  FROM src LEFT JOIN pc ON src.cp = pc.code_postal AND src.vk = pc.pk
),
m2 AS (
  SELECT m1.*, ir.iris_id, ir.code_iris FROM m1 LEFT JOIN ir ON m1.c_insee = ir.depcom AND m1.lk = ir.ik
),
geo AS (
  SELECT m2.*, coalesce(right(code_iris, 4), '0000') AS c_iris,
    CAST(CASE WHEN c_insee IS NOT NULL AND code_iris IS NOT NULL THEN 1
              WHEN c_insee IS NOT NULL THEN 2 ELSE 8 END AS INTEGER) AS c_qualite_iris,
    coalesce(c_insee, '') || coalesce(right(code_iris, 4), '0000') AS codgeo
  FROM m2
)"""


GEOCODE_CUSTOMERS_SQL = f"WITH {_geo_ctes()}\nSELECT {_GEO_OUT}, {_GEO_CODES} FROM geo"

GEOCODE_ALL_ROLES_SQL = f"""WITH {_geo_ctes()}
SELECT civilite, prenom, nom, complement_nom, adresse, complement_adrs, lieu_dit, cp, ville, id_client,
       pays, email, tel, {_GEO_CODES} FROM geo"""

GEOCODE_CUSTOMERS_FIRST_MATCH_SQL = f"WITH {_geo_ctes(dedupe=True)}\nSELECT {_GEO_OUT}, {_GEO_CODES}, id FROM geo"

_SPLIT_CONTACTS = f"""(
  SELECT id, top_tnp, civilite, regexp_extract_all(nom, '{_TOKEN}')[2] AS prenom,
         regexp_extract_all(nom, '{_TOKEN}')[3] AS nom, complement_nom, adresse, complement_adrs, lieu_dit,
         num_voie, bis_ter, type_voie_court, type_voie_long, lib_voie, cp, ville, id_client, pays, email, tel,
         regexp_extract_all(nom, '{_TOKEN}')[1] AS gender
  FROM contact_list
)"""

GEOCODE_CONTACTS_SPLIT_NAMES_SQL = f"""WITH {_geo_ctes(_SPLIT_CONTACTS)}
SELECT id, top_tnp, civilite, prenom, nom, complement_nom, adresse, complement_adrs, lieu_dit, num_voie, bis_ter,
       type_voie_court, type_voie_long, lib_voie, cp, ville, id_client, pays, email, tel, gender, {_GEO_CODES}
FROM geo"""

FULL_NAME_SPLIT_SQL = f"""SELECT id, regexp_extract_all(nom, '{_TOKEN}')[1] AS gender,
  regexp_extract_all(nom, '{_TOKEN}')[2] AS prenom, regexp_extract_all(nom, '{_TOKEN}')[3] AS nom
FROM contact_list"""

FOLD_PLACE_NAMES_SQL = f"""SELECT id, {_fold_place('ville', 'none')} AS ville_key,
  {_fold_place('lieu_dit', '')} AS lieu_dit_key FROM true_table_entree"""

REPAIR_INSEE_CODES_SQL = f"SELECT id, code_commune_insee, {_repair('code_commune_insee')} AS c_insee FROM refcp"

MATCH_COMMUNE_SQL = f"WITH {_geo_ctes()}\nSELECT id, refcp_id, c_insee FROM geo"

MATCH_IRIS_SQL = f"WITH {_geo_ctes()}\nSELECT id, refcp_id, iris_id, c_insee, code_iris, c_iris FROM geo"

GEOCODE_MATCH_QUALITY_COUNTS_SQL = f"""WITH {_geo_ctes()}
SELECT c_qualite_iris, count(*) AS rows, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM geo) AS share
FROM geo GROUP BY c_qualite_iris ORDER BY c_qualite_iris"""

GEOCODE_QUALITY_BY_DEPARTMENT_SQL = f"""WITH {_geo_ctes()}
SELECT regexp_extract(lpad(CAST(cp AS VARCHAR), 5, '0'), '^(9[78].|..)', 1) AS departement, count(*) AS rows,
  count(*) FILTER (WHERE c_qualite_iris = 1) AS area_matched,
  count(*) FILTER (WHERE c_qualite_iris = 2) AS commune_only,
  count(*) FILTER (WHERE c_qualite_iris = 8) AS unmatched,
  (count(*) FILTER (WHERE c_qualite_iris IN (1, 2))) / CAST(count(*) AS DOUBLE) AS matched_share
FROM geo GROUP BY 1 ORDER BY 1 NULLS FIRST"""

UNMATCHED_ADDRESS_SUMMARY_SQL = f"""WITH {_geo_ctes()}
SELECT cp, ville, count(*) AS customers FROM geo WHERE c_qualite_iris = 8 GROUP BY cp, ville"""

AREA_MEAN_AGE_SQL = f"""SELECT codgeo, {_AREA_AGE} AS e_age_geo FROM tbrefgeo
QUALIFY row_number() OVER (PARTITION BY codgeo ORDER BY id) = 1"""

FIRST_NAME_MEAN_AGE_SQL = f"""SELECT lower(prenom) AS prenom_key, {_name_age(False)} AS e_age_prenom
FROM table_prenoms_table_prenoms QUALIFY row_number() OVER (PARTITION BY lower(prenom) ORDER BY id) = 1"""

FIRST_NAME_MEAN_AGE_WEIGHTED_SQL = f"""SELECT lower(prenom) AS prenom_key, {_name_age(True)} AS e_age_prenom
FROM table_prenoms_table_prenoms QUALIFY row_number() OVER (PARTITION BY lower(prenom) ORDER BY id) = 1"""

FOLD_FIRST_NAMES_SQL = f"SELECT id, {_fold_first_name('prenom')} AS prenom_key FROM true_table_entree"

SEX_FROM_FIRST_NAME_SQL = """SELECT id, sexe, prenom,
  CASE WHEN sexe IN ('H', 'F') THEN sexe WHEN prenom IS NULL OR prenom = '' THEN NULL
       WHEN lower(right(prenom, 1)) = 'a' THEN 'F' ELSE 'M' END AS e_sexe
FROM true_table_entree"""

SEX_FROM_TITLE_SQL = """SELECT id, civilite,
  CASE WHEN civilite IN ('M.', 'Mr', 'Monsieur') THEN 'Homme' ELSE 'Femme' END AS sexe
FROM true_table_entree"""

ATTACH_GEOCODES_BY_ROW_ID_SQL = f"""WITH {_geo_ctes()}
SELECT c.id, g.id_client, g.c_insee, g.c_iris, g.c_qualite_iris, g.codgeo
FROM true_table_entree c LEFT JOIN geo g ON CAST(c.id AS VARCHAR) = g.id_client"""


def _estimate_sql(
    *,
    join_on: str = "CAST(c.id AS VARCHAR) = g.id_client",
    declared_sex: bool = False,
    declared_age: bool = False,
    fold_lookup: bool = False,
    shrink: str | None = None,
    null_birth_year: bool = False,
) -> str:
    name_key = _fold_first_name("prenom") if fold_lookup else "lower(prenom)"
    sexe = "c.sexe" if declared_sex else "'NA'"
    if declared_age:
        ages = """CAST(NULL AS DOUBLE) AS e_age_geo, CAST(NULL AS DOUBLE) AS e_age_prenom,
                  CAST(c.age_declare AS DOUBLE) AS e_age, 1 AS e_top_age_ok"""
    else:
        ages = """a.e_age_geo, n.e_age_prenom,
                  coalesce((a.e_age_geo + n.e_age_prenom) / 2, a.e_age_geo, n.e_age_prenom) AS e_age,
                  CASE WHEN coalesce(a.e_age_geo, n.e_age_prenom) IS NOT NULL THEN 2 ELSE 3 END AS e_top_age_ok"""
    if shrink == "all":
        shrunk = "e_age - (e_age - (SELECT avg(e_age) FROM est0)) / 2"
    elif shrink is not None:
        shrunk = f"CASE WHEN {shrink} IS NOT NULL THEN e_age - (e_age - avg(e_age) OVER (PARTITION BY {shrink})) / 2 END"
    else:
        shrunk = "e_age"
    year = f"{AS_OF_YEAR} - CAST(round_even(coalesce(e_age, 0), 0) AS INTEGER)"
    if null_birth_year:
        year = f"CASE WHEN e_age IS NOT NULL THEN {year} END"
    return f"""WITH {_geo_ctes()},
area AS ({AREA_MEAN_AGE_SQL}),
names AS (
  SELECT {name_key} AS prenom_key, {_name_age(False)} AS e_age_prenom
  FROM table_prenoms_table_prenoms QUALIFY row_number() OVER (PARTITION BY {name_key} ORDER BY id) = 1
),
cg AS (
  SELECT c.*, g.c_insee, g.c_iris, g.c_qualite_iris, g.codgeo
  FROM true_table_entree c LEFT JOIN geo g ON {join_on.replace('g.id_client', 'g.id_client')}
),
est0 AS (
  SELECT c.*, {sexe} AS sexe_out,
    CASE WHEN {sexe} IN ('H', 'F') THEN {sexe} WHEN c.prenom IS NULL OR c.prenom = '' THEN NULL
         WHEN lower(right(c.prenom, 1)) = 'a' THEN 'F' ELSE 'M' END AS e_sexe,
    {ages}
  FROM cg c LEFT JOIN area a ON c.codgeo = a.codgeo LEFT JOIN names n ON {_fold_first_name('c.prenom')} = n.prenom_key
),
est1 AS (SELECT * REPLACE ({shrunk} AS e_age) FROM est0),
est AS (
  SELECT *, {year} AS e_annee_naissance,
    CASE WHEN e_top_age_ok = 2 THEN
           CASE WHEN e_age_geo IS NOT NULL AND e_age_prenom IS NOT NULL THEN
                  CASE WHEN abs(e_age_geo - e_age_prenom) < 5 THEN 'Confiance ++'
                       WHEN abs(e_age_geo - e_age_prenom) < 10 THEN 'Confiance +' ELSE 'Confiance' END
                ELSE 'Confiance' END
         WHEN e_top_age_ok = 3 THEN 'Confiance -' ELSE 'Confiance --' END AS indice_conf_age
  FROM est1
)
SELECT CAST(e_annee_naissance AS INTEGER) AS e_annee_naissance, 0.9::DOUBLE AS e_p_5ans, indice_conf_age,
  CAST(e_top_age_ok AS INTEGER) AS e_top_age_ok, CAST(e_age AS DOUBLE) AS e_age, e_sexe, c_insee, c_iris,
  CAST(c_qualite_iris AS INTEGER) AS c_qualite_iris, civilite, codgeo, complement_adrs, complement_nom, cp,
  e_age_geo, e_age_prenom, CAST(id AS VARCHAR) AS id, pays, prenom, sexe_out AS sexe, ville
FROM est"""


ESTIMATE_AGE_SEX_SQL = _estimate_sql()
ESTIMATE_AGE_SEX_BY_CLIENT_KEY_SQL = _estimate_sql(join_on="c.id_client = g.id_client")
ESTIMATE_AGE_SEX_DECLARED_AGE_SQL = _estimate_sql(declared_age=True)
ESTIMATE_AGE_SEX_DECLARED_SEX_SQL = _estimate_sql(declared_sex=True)
ESTIMATE_AGE_SEX_FOLDED_NAMES_SQL = _estimate_sql(fold_lookup=True)
ESTIMATE_AGE_SEX_GLOBAL_SHRINK_SQL = _estimate_sql(shrink="all")
ESTIMATE_AGE_SEX_GROUP_SHRINK_SQL = _estimate_sql(shrink="ville")
ESTIMATE_AGE_SEX_NULL_BIRTH_YEAR_SQL = _estimate_sql(null_birth_year=True)

CONFIDENCE_LABEL_BY_EVIDENCE_SQL = f"""WITH e AS ({ESTIMATE_AGE_SEX_SQL})
SELECT id, e_age_geo, e_age_prenom,
  CASE WHEN e_age_geo IS NOT NULL AND e_age_prenom IS NOT NULL THEN
         CASE WHEN abs(e_age_geo - e_age_prenom) < 5 THEN 'Confiance ++'
              WHEN abs(e_age_geo - e_age_prenom) < 10 THEN 'Confiance +' ELSE 'Confiance' END
       WHEN e_age_geo IS NOT NULL OR e_age_prenom IS NOT NULL THEN 'Confiance -'
       ELSE 'Confiance --' END AS indice_conf_evidence
FROM e"""

_PROFILE_MEASURES = (
    "age_retraite, age_etud, rfmd911, tx_seul, tx_fammono, tx_coupsenf, tx_coupaenf, et_niv0, et_niv1, et_niv2, "
    "propr, locat, locat_hlm, h_ind, t_comm, typocom, rev, c_indice_qualite_rev, t_mm, t_m, t_p, t_pp, "
    "c_indice_qualite_formation, c_indice_qualite_menage, c_indice_qualite_pcs, c_indice_qualite_logement"
)


def _profile_sql(first_match: bool = False) -> str:
    pick = "QUALIFY row_number() OVER (PARTITION BY codgeo ORDER BY id) = 1" if first_match else ""
    measures = ", ".join("a." + m.strip() for m in _PROFILE_MEASURES.split(","))
    return f"""WITH {_geo_ctes()},
g AS (SELECT {_GEO_OUT}, {_GEO_CODES} FROM geo),
a AS (SELECT * FROM maj_2014_references_maj_2014_references {pick})
SELECT g.*, a.id, {measures} FROM g LEFT JOIN a ON g.codgeo = a.codgeo"""


ATTACH_AREA_PROFILE_SQL = _profile_sql()
ATTACH_AREA_PROFILE_FIRST_MATCH_SQL = _profile_sql(first_match=True)

AREA_PROFILE_COVERAGE_SQL = f"""WITH {_geo_ctes()}
SELECT c_qualite_iris, count(*) AS rows,
  count(*) FILTER (WHERE codgeo IN (SELECT codgeo FROM tbrefgeo)) AS with_demography,
  count(*) FILTER (WHERE codgeo IN (SELECT codgeo FROM maj_2014_references_maj_2014_references)) AS with_profile
FROM geo GROUP BY c_qualite_iris ORDER BY c_qualite_iris"""

# --- reports -----------------------------------------------------------------------------

_GEO_ROWS = f"WITH {_geo_ctes()}, g AS (SELECT {_GEO_OUT}, {_GEO_CODES} FROM geo)"

REPORT_TITLE_COUNTS_SQL = f"""{_GEO_ROWS}
SELECT civilite, count(*) AS counts FROM g WHERE civilite IS NOT NULL GROUP BY civilite
ORDER BY counts DESC, civilite"""

REPORT_TOWN_COUNTS_SQL = f"""{_GEO_ROWS}
SELECT ville, count(*) AS counts FROM g WHERE ville IS NOT NULL GROUP BY ville ORDER BY counts DESC, ville"""

_TITLE_SEX = "CASE WHEN civilite IN ('M.', 'Mr', 'Monsieur') THEN 'Homme' ELSE 'Femme' END"

REPORT_SEX_SHARES_SQL = f"""{_GEO_ROWS}
SELECT {_TITLE_SEX} AS sexe, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM g) AS pourcentage
FROM g GROUP BY 1 ORDER BY pourcentage DESC, sexe"""

REPORT_SEX_BY_TOWN_SQL = f"""{_GEO_ROWS}
SELECT ville, count(*) FILTER (WHERE {_TITLE_SEX} = 'Femme') AS femme,
       count(*) FILTER (WHERE {_TITLE_SEX} = 'Homme') AS homme
FROM g WHERE ville IS NOT NULL GROUP BY ville ORDER BY ville"""

REPORT_INSEE_COUNTS_SQL = f"""{_GEO_ROWS}
SELECT c_insee AS code_insee, count(*) AS counts FROM g WHERE c_insee IS NOT NULL GROUP BY c_insee
ORDER BY counts DESC, code_insee"""

REPORT_INSEE_SHARES_SQL = f"""{_GEO_ROWS}
SELECT c_insee AS code_insee,
  count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM g WHERE c_insee IS NOT NULL) AS pourcentage
FROM g WHERE c_insee IS NOT NULL GROUP BY c_insee ORDER BY pourcentage DESC, code_insee"""

REPORT_TOWN_SHARES_SQL = f"""{_GEO_ROWS}
SELECT ville, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM g WHERE ville IS NOT NULL) AS pourcentage
FROM g WHERE ville IS NOT NULL GROUP BY ville ORDER BY pourcentage DESC, ville"""

_AGED = f"WITH e AS ({ESTIMATE_AGE_SEX_SQL}), aged AS (SELECT *, CAST({REPORT_YEAR} - e_annee_naissance AS INTEGER) AS age FROM e)"

REPORT_AGE_DISTRIBUTION_SQL = f"""{_AGED}
SELECT age, count(*) AS counts FROM aged WHERE age IS NOT NULL GROUP BY age ORDER BY age"""

REPORT_MEAN_AGE_BY_TOWN_SQL = f"""{_AGED}
SELECT ville, avg(CAST(age AS DOUBLE)) AS moyenne_age FROM aged WHERE ville IS NOT NULL GROUP BY ville ORDER BY ville"""

REPORT_MEAN_AGE_BY_SEX_SQL = f"""{_AGED}
SELECT sexe, avg(CAST(age AS DOUBLE)) AS age_moyen FROM aged WHERE sexe IS NOT NULL GROUP BY sexe ORDER BY sexe"""

REPORT_MEAN_AGE_BY_ESTIMATED_SEX_SQL = f"""{_AGED}
SELECT e_sexe, avg(CAST(age AS DOUBLE)) AS age_moyen FROM aged WHERE e_sexe IS NOT NULL GROUP BY e_sexe
ORDER BY e_sexe"""

REPORT_AGE_BAND_COUNTS_SQL = f"""{_AGED},
bands(ord, tranche_age, lo, hi) AS (
  VALUES (0, '<20', 0, 20), (1, '20-40', 20, 40), (2, '40-60', 40, 60), (3, '60-80', 60, 80), (4, '80+', 80, 100)
)
SELECT b.tranche_age, count(aged.age) AS counts
FROM bands b LEFT JOIN aged ON aged.age > b.lo AND aged.age <= b.hi
GROUP BY b.ord, b.tranche_age ORDER BY counts DESC, b.ord"""

_PROFILED = f"WITH p AS ({ATTACH_AREA_PROFILE_SQL})"


def _mean_by(key: str, value: str, out: str) -> str:
    return f"""{_PROFILED}
SELECT {key}, avg(CAST({value} AS DOUBLE)) AS {out} FROM p WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY {key}"""


def _totals(columns: list[str], name: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i} AS ord, '{c}' AS {name}, coalesce(CAST(sum({c}) AS DOUBLE), 0.0) AS counts FROM p"
        for i, c in enumerate(columns)
    )
    return f"{_PROFILED}\nSELECT {name}, counts FROM ({parts}) ORDER BY ord"


REPORT_MEAN_INCOME_BY_TOWN_SQL = _mean_by("ville", "rev", "moyenne_revenu")
REPORT_HOUSING_QUALITY_BY_COMMUNE_SQL = _mean_by(
    "nom_de_la_commune", "c_indice_qualite_logement", "qualite_logement_moyenne"
)
REPORT_SINGLE_PARENT_BY_COMMUNE_SQL = _mean_by("nom_de_la_commune", "tx_fammono", "taux_familles_monoparentales")
REPORT_INCOME_QUALITY_BY_TOWN_SQL = _mean_by("ville", "c_indice_qualite_rev", "qualite_revenu_moyenne")
REPORT_HOUSING_TOTALS_SQL = _totals(["propr", "locat", "locat_hlm"], "type_logement")
REPORT_EDUCATION_TOTALS_SQL = _totals(["et_niv0", "et_niv1", "et_niv2"], "niveau_education")
REPORT_COUPLE_TOTALS_SQL = _totals(["tx_coupsenf", "tx_coupaenf"], "type_couple")

# The stream's committed rows equal the batch geocodes as a multiset.
GEOCODE_CUSTOMER_STREAM_SQL = GEOCODE_CUSTOMERS_SQL

EXPORT_ENRICHED_CSV_SQL = f"""WITH {_geo_ctes()}
SELECT {", ".join(f"nullif(CAST({c.strip()} AS VARCHAR), '') AS {c.strip()}" for c in (_GEO_OUT + ", " + _GEO_CODES).split(","))}
FROM geo"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS output, count(*) AS rows FROM ({sql})"


ENRICH_END_TO_END_SQL = "\nUNION ALL\n".join(
    _count(n, q)
    for n, q in (
        ("enriched_clients", GEOCODE_CUSTOMERS_SQL),
        ("age_sexe_results", ESTIMATE_AGE_SEX_SQL),
        ("enriched_clients_with_references", ATTACH_AREA_PROFILE_SQL),
        ("report_title_counts", REPORT_TITLE_COUNTS_SQL),
        ("report_town_counts", REPORT_TOWN_COUNTS_SQL),
        ("report_sex_shares", REPORT_SEX_SHARES_SQL),
        ("report_sex_by_town", REPORT_SEX_BY_TOWN_SQL),
        ("report_insee_counts", REPORT_INSEE_COUNTS_SQL),
        ("report_insee_shares", REPORT_INSEE_SHARES_SQL),
        ("report_town_shares", REPORT_TOWN_SHARES_SQL),
        ("report_age_distribution", REPORT_AGE_DISTRIBUTION_SQL),
        ("report_mean_age_by_town", REPORT_MEAN_AGE_BY_TOWN_SQL),
        ("report_age_band_counts", REPORT_AGE_BAND_COUNTS_SQL),
        ("report_mean_age_by_sex", REPORT_MEAN_AGE_BY_SEX_SQL),
    )
)

FIRST_NAME_SEX_FROM_BIRTHS_SQL = f"""WITH births AS (
    SELECT {_fold_first_name('prenom')} AS name_key,
           coalesce(sum(nombre) FILTER (sexe = 1), 0) AS men, coalesce(sum(nombre) FILTER (sexe = 2), 0) AS women
    FROM births_by_sex GROUP BY 1
), unisex AS (
    SELECT DISTINCT {_fold_first_name('prenom')} AS name_key FROM table_prenoms_table_prenoms WHERE top_unisex = 1
)
SELECT id, prenom, sexe,
       CASE WHEN sexe IN ('H', 'F') THEN sexe
            WHEN u.name_key IS NOT NULL THEN NULL
            WHEN women > men THEN 'F' WHEN men > women THEN 'M' END AS e_sexe,
       women / nullif(women + men, 0) AS part_femmes
FROM (SELECT *, {_fold_first_name('prenom')} AS name_key FROM true_table_entree) c
LEFT JOIN births b ON b.name_key = c.name_key LEFT JOIN unisex u ON u.name_key = c.name_key"""

REPORT_CONFIDENCE_BY_TOWN_SQL = f"""SELECT ville, indice_conf_age, count(*) AS customers
FROM ({ESTIMATE_AGE_SEX_SQL}) WHERE ville IS NOT NULL GROUP BY ALL ORDER BY ville, indice_conf_age"""

AREA_PENETRATION_SQL = f"""WITH found AS (
    SELECT codgeo, count(*) AS n FROM ({GEOCODE_CUSTOMERS_FIRST_MATCH_SQL}) GROUP BY 1
), areas AS (
    SELECT codgeo, f + m AS residents FROM tbrefgeo QUALIFY row_number() OVER (PARTITION BY codgeo ORDER BY id) = 1
)
SELECT a.codgeo, a.residents::DOUBLE AS residents, coalesce(n, 0) AS customers,
       1000 * coalesce(n, 0) / nullif(a.residents::DOUBLE, 0) AS per_1000
FROM areas a LEFT JOIN found ON found.codgeo = a.codgeo"""

GEOCODE_POSTCODE_FALLBACK_SQL = f"""WITH {_geo_ctes()},
single AS (
  SELECT code_postal, arg_min(nom_de_la_commune, id) AS name, min({_repair('code_commune_insee')}) AS insee
  FROM refcp GROUP BY 1 HAVING count(DISTINCT {_repair('code_commune_insee')}) = 1
)
SELECT {_GEO_OUT}, {_GEO_CODES}, id FROM geo LEFT JOIN (SELECT code_postal AS known FROM single) ON cp = known
WHERE c_insee IS NOT NULL OR known IS NULL
UNION ALL BY NAME
SELECT {_GEO_OUT}, s.code_postal, s.name AS nom_de_la_commune, s.insee AS c_insee,
  coalesce(right(ir.code_iris, 4), '0000') AS c_iris, 3 AS c_qualite_iris,
  s.insee || coalesce(right(ir.code_iris, 4), '0000') AS codgeo, id
FROM m1 JOIN single s ON cp = s.code_postal LEFT JOIN ir ON s.insee = ir.depcom AND m1.lk = ir.ik
WHERE m1.c_insee IS NULL"""

SUGGEST_TOWN_CORRECTIONS_SQL = f"""WITH open AS ({UNMATCHED_ADDRESS_SUMMARY_SQL}), near AS (
  SELECT cp, ville, nom_de_la_commune AS suggestion,
         levenshtein({_fold_place('ville', '')}, {_fold_place('nom_de_la_commune', '')})::INTEGER AS distance
  FROM open JOIN refcp ON cp = code_postal WHERE ville IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cp, ville ORDER BY distance, suggestion) = 1
)
SELECT open.cp, open.ville, customers, suggestion, distance FROM open LEFT JOIN near USING (cp, ville)"""

CURRENT_CUSTOMERS_SQL = f"""WITH person AS (
  SELECT *, dense_rank() OVER (ORDER BY {_fold_first_name("trim(prenom, ' ')")}, {_fold_first_name("trim(nom, ' ')")}, id_client,
      CASE WHEN id_client IS NULL THEN to_json({{'a': [sexe, civilite, prenom, nom, complement_nom, adresse, complement_adrs,
        lieu_dit, num_voie::VARCHAR, bis_ter, type_voie_court, type_voie_long, lib_voie, cp::VARCHAR, ville, pays, email, tel,
        age_declare::VARCHAR]}})::VARCHAR END) AS person
  FROM true_table_entree
), counts AS (
  SELECT person, max(id) AS id, count(*) AS records, count(DISTINCT [adresse, cp::VARCHAR, ville]) AS addresses
  FROM person GROUP BY 1
)
SELECT c.*, records, addresses FROM true_table_entree c JOIN counts USING (id)"""

AGE_ESTIMATE_ACCURACY_SQL = f"""SELECT indice_conf_age, count(*) AS declared, count(e_age) AS estimated,
  avg(e_age - age_declare) AS mean_error, avg(abs(e_age - age_declare)) AS mean_abs_error,
  avg((abs(e_age - age_declare) <= 5)::INTEGER) AS within_5
FROM ({ESTIMATE_AGE_SEX_SQL}) e JOIN true_table_entree c ON e.id = c.id::VARCHAR
WHERE age_declare IS NOT NULL GROUP BY 1"""

_NAMED_CONTACTS = f"""(
  SELECT id, lieu_dit, cp, ville,
    CASE WHEN top_tnp = 1 THEN t[1] ELSE civilite END AS civilite,
    CASE WHEN top_tnp = 1 THEN t[2] ELSE prenom END AS prenom,
    CASE WHEN top_tnp = 1 THEN t[3] ELSE nom END AS nom
  FROM (SELECT *, regexp_extract_all(nom, '{_TOKEN}') AS t FROM contact_list)
)"""

ENRICH_CONTACTS_SQL = f"""WITH {_geo_ctes(_NAMED_CONTACTS, dedupe=True)},
area AS ({AREA_MEAN_AGE_SQL}), names AS ({FIRST_NAME_MEAN_AGE_SQL}),
aged AS (
  SELECT geo.*, e_age_geo, e_age_prenom, coalesce((e_age_geo + e_age_prenom) / 2, e_age_geo, e_age_prenom) AS age
  FROM geo LEFT JOIN area USING (codgeo) LEFT JOIN names ON {_fold_first_name('geo.prenom')} = prenom_key
),
shrunk AS (SELECT *, age - (age - (SELECT avg(age) FROM aged)) / 2 AS e_age FROM aged),
income AS (SELECT codgeo, arg_min_null(rev, id) AS rev FROM maj_2014_references_maj_2014_references GROUP BY 1)
SELECT id, civilite, prenom, nom, c_insee, c_iris, c_qualite_iris, codgeo,
  CASE WHEN prenom = '' THEN NULL WHEN lower(right(prenom, 1)) = 'a' THEN 'F' WHEN prenom IS NOT NULL THEN 'M' END AS e_sexe,
  e_age_geo, e_age_prenom, e_age, CASE WHEN e_age IS NULL THEN 3 ELSE 2 END AS e_top_age_ok,
  CASE WHEN e_age IS NULL THEN 'Confiance -' WHEN abs(e_age_geo - e_age_prenom) < 5 THEN 'Confiance ++'
       WHEN abs(e_age_geo - e_age_prenom) < 10 THEN 'Confiance +' ELSE 'Confiance' END AS indice_conf_age,
  2023 - round_even(coalesce(e_age, 0), 0)::INTEGER AS e_annee_naissance, rev
FROM shrunk LEFT JOIN income USING (codgeo)"""
