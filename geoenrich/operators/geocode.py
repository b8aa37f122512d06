"""Geocoding: customer address to commune code, IRIS area code and match quality.

Two left equi-joins against reference tables:

1. commune match on ``(cp, fold(ville)) = (code_postal, fold(nom_de_la_commune))``;
2. IRIS match on ``(c_insee, fold(lieu_dit)) = (depcom, fold(lib_iris))``.

Both reference tables are reduced to their key and output columns and
broadcast after a size check, so customers are never shuffled. Repeated
lookup keys multiply customer rows unless ``first_match`` keeps only the
lowest-id reference row per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import codes
from geoenrich.functions.text import fold_place, normalize_name, split_full_name
from geoenrich.operators.joins import lookup_join
from geoenrich.operators.lookups import first_row_per_key

# Optional customer roles, in output order.
ROLES = (
    "civilite",
    "prenom",
    "nom",
    "complement_nom",
    "adresse",
    "complement_adrs",
    "lieu_dit",
    "cp",
    "ville",
    "id_client",
    "pays",
    "email",
    "tel",
)
# Roles bound by default: those the customer file is enriched with.
DEFAULT_ROLES = ("civilite", "prenom", "nom", "lieu_dit", "cp", "ville", "id_client")
# Columns the geocoder adds, in order.
GEOCODE_COLUMNS = ("code_postal", "nom_de_la_commune", "c_insee", "c_iris", "c_qualite_iris", "codgeo")


def postcode_lookup(refcp: DataFrame, first_match: bool = False) -> DataFrame:
    """Postcode table reduced to its join keys and output columns."""
    prepared = refcp.select(
        F.col("id").alias("refcp_id"),
        F.col("code_postal").alias("_pc_code"),
        fold_place(F.col("nom_de_la_commune"), "none").alias("_pc_key"),
        F.col("code_postal"),
        F.col("nom_de_la_commune"),
        codes.repair_insee(F.col("code_commune_insee")).alias("c_insee"),
    )
    if first_match:
        prepared = first_row_per_key(prepared, ["_pc_code", "_pc_key"], "refcp_id")
    return prepared


def iris_lookup(iris: DataFrame, first_match: bool = False) -> DataFrame:
    """IRIS table reduced to its join keys and code."""
    prepared = iris.select(
        F.col("id").alias("iris_id"),
        F.col("depcom").alias("_ir_commune"),
        fold_place(F.col("lib_iris"), "").alias("_ir_key"),
        F.col("code_iris"),
    )
    if first_match:
        prepared = first_row_per_key(prepared, ["_ir_commune", "_ir_key"], "iris_id")
    return prepared


def with_place_keys(customers: DataFrame) -> DataFrame:
    """Add the folded town and locality keys used by both matches."""
    lieu = F.col("lieu_dit") if "lieu_dit" in customers.columns else F.lit(None).cast("string")
    return customers.withColumns(
        {"_ville_key": fold_place(F.col("ville"), "none"), "_lieu_key": fold_place(lieu, "")}
    )


def match_commune(customers: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Left join of keyed customers to prepared postcode rows; adds refcp columns."""
    cond = (F.col("cp") == F.col("_pc_code")) & (F.col("_ville_key") == F.col("_pc_key"))
    return lookup_join(customers, postcodes, cond, "left").drop("_pc_code", "_pc_key")


def place_by_postcode(matched: DataFrame, refcp: DataFrame) -> DataFrame:
    """Give rows without a commune that of their postcode, where the postcode serves a single one.

    Adds ``_by_postcode``, true for the rows placed this way. Code and name of the town are those of
    the postcode's lowest-id row.
    """
    single = (
        refcp.groupBy(F.col("code_postal").alias("_only_cp"))
        .agg(
            F.min_by("nom_de_la_commune", "id").alias("_only_name"),
            F.min(codes.repair_insee(F.col("code_commune_insee"))).alias("_only_insee"),
            F.max(codes.repair_insee(F.col("code_commune_insee"))).alias("_other_insee"),
        )
        .where(F.col("_only_insee") == F.col("_other_insee"))
        .drop("_other_insee")
    )
    placed = lookup_join(matched, single, F.col("c_insee").isNull() & (F.col("cp") == F.col("_only_cp")), "left")
    return placed.withColumns(
        {
            "_by_postcode": F.col("_only_cp").isNotNull(),
            "code_postal": F.coalesce("code_postal", "_only_cp"),
            "nom_de_la_commune": F.coalesce("nom_de_la_commune", "_only_name"),
            "c_insee": F.coalesce("c_insee", "_only_insee"),
        }
    ).drop("_only_cp", "_only_name", "_only_insee")


def match_iris(matched: DataFrame, areas: DataFrame) -> DataFrame:
    """Left join of commune-matched rows to prepared IRIS rows; adds the IRIS code."""
    cond = (F.col("c_insee") == F.col("_ir_commune")) & (F.col("_lieu_key") == F.col("_ir_key"))
    return lookup_join(matched, areas, cond, "left").drop("_ir_commune", "_ir_key")


def derive_codes(df: DataFrame) -> DataFrame:
    """IRIS suffix, match quality and area key from the matched codes."""
    return df.withColumns(
        {
            "c_iris": codes.iris_suffix(F.col("code_iris")),
            "c_qualite_iris": codes.match_quality(F.col("c_insee"), F.col("code_iris")).cast("int"),
        }
    ).withColumn("codgeo", codes.area_key(F.col("c_insee"), F.col("c_iris")))


def bind_roles(customers: DataFrame, roles: Mapping[str, str | None], carry: Sequence[str] = ()) -> DataFrame:
    """Select the customer columns bound to roles, named by role, in role order.

    A role bound to ``None`` is left out. The locality role may be absent from
    the table; it is then a NULL column. ``carry`` columns are
    kept under their own names after the roles.
    """
    by_name = {normalize_name(c): c for c in customers.columns}
    selected = []
    for role in ROLES:
        column = roles.get(role)
        if column is None:
            continue
        source = column if column in customers.columns else by_name.get(normalize_name(column))
        if source is None:
            if role == "lieu_dit":
                selected.append(F.lit(None).cast("string").alias(role))
                continue
            raise ValueError(f"column {column!r} for role {role!r} is not in the table")
        selected.append(F.col(source).alias(role))
    selected.extend(F.col(c) for c in carry)
    return customers.select(*selected)


def split_names(contacts: DataFrame, name_column: str = "nom") -> DataFrame:
    """Replace ``prenom`` and ``nom`` by the tokens of a full-name field; append ``gender``."""
    gender, first, last = split_full_name(F.col(name_column))
    out = contacts.select(
        *[F.col(c).alias(normalize_name(c)) for c in contacts.columns if normalize_name(c) not in ("prenom", "nom", "gender")],
        first.alias("prenom"),
        last.alias("nom"),
        gender.alias("gender"),
    )
    ordered = []
    for c in contacts.columns:
        n = normalize_name(c)
        if n not in ordered and n != "gender":
            ordered.append(n)
    for n in ("prenom", "nom"):
        if n not in ordered:
            ordered.append(n)
    return out.select(*ordered, "gender")


def geocode(
    customers: DataFrame,
    refcp: DataFrame,
    iris: DataFrame,
    *,
    roles: Mapping[str, str | None] | None = None,
    split_name: bool = False,
    name_column: str = "nom",
    first_match: bool = False,
    postcode_fallback: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Geocode a customer table.

    ``roles`` maps role names (see :data:`ROLES`) to columns; by default the
    seven roles of :data:`DEFAULT_ROLES` are bound to same-named columns. With
    ``split_name`` every input column is kept (normalised names), ``prenom`` and
    ``nom`` come from splitting ``name_column`` and ``gender`` is appended.
    ``postcode_fallback`` places rows whose town matches nothing by their postcode
    where it serves a single commune, with match quality 3.
    ``carry`` lists extra input columns appended after the geocode columns.
    Output: the customer columns, then :data:`GEOCODE_COLUMNS`.
    """
    if split_name:
        base = split_names(customers, name_column)
    else:
        base = bind_roles(customers, roles if roles is not None else {r: r for r in DEFAULT_ROLES}, carry)
    out_columns = [c for c in base.columns if c not in carry] + list(GEOCODE_COLUMNS) + list(carry)
    keyed = with_place_keys(base)
    matched = match_commune(keyed, postcode_lookup(refcp, first_match))
    if postcode_fallback:
        matched = place_by_postcode(matched, refcp)
    derived = derive_codes(match_iris(matched, iris_lookup(iris, first_match)))
    if postcode_fallback:
        quality = F.when(F.col("_by_postcode"), F.lit(codes.QUALITY_POSTCODE)).otherwise(F.col("c_qualite_iris"))
        derived = derived.withColumn("c_qualite_iris", quality.cast("int"))
    return derived.select(*out_columns)


def closest_towns(addresses: DataFrame, refcp: DataFrame) -> DataFrame:
    """Add to each ``(cp, ville, ...)`` row the town name of its postcode that is spelt most alike.

    ``distance`` counts the characters to insert, delete or replace between the folded names; of equally
    close names the first in code point order is the ``suggestion``. Both are NULL without postcode, town
    or a known postcode.
    """
    towns = refcp.select(F.col("code_postal").alias("_cp"), "nom_de_la_commune").distinct()
    near = lookup_join(addresses, towns, F.col("ville").isNotNull() & (F.col("cp") == F.col("_cp")), "left")
    distance = F.levenshtein(fold_place(F.col("ville"), ""), fold_place(F.col("nom_de_la_commune"), ""))
    named = F.when(F.col("_cp").isNotNull(), F.struct(distance.alias("distance"), F.col("nom_de_la_commune").alias("suggestion")))
    return (
        near.groupBy(*addresses.columns)
        .agg(F.min(named).alias("_best"))
        .select(*addresses.columns, "_best.suggestion", "_best.distance")
    )


def match_commune_rows(customers: DataFrame, refcp: DataFrame) -> DataFrame:
    """``(id, refcp_id, c_insee)`` for every customer and matching postcode row."""
    keyed = with_place_keys(customers.select("id", "cp", "ville"))
    return match_commune(keyed, postcode_lookup(refcp)).select("id", "refcp_id", "c_insee")


def match_iris_rows(customers: DataFrame, refcp: DataFrame, iris: DataFrame) -> DataFrame:
    """``(id, refcp_id, iris_id, c_insee, code_iris, c_iris)`` after both matches."""
    cols = ["id", "cp", "ville"] + (["lieu_dit"] if "lieu_dit" in customers.columns else [])
    keyed = with_place_keys(customers.select(*cols))
    joined = match_iris(match_commune(keyed, postcode_lookup(refcp)), iris_lookup(iris))
    return joined.select(
        "id", "refcp_id", "iris_id", "c_insee", "code_iris", codes.iris_suffix(F.col("code_iris")).alias("c_iris")
    )


def place_keys(customers: DataFrame) -> DataFrame:
    """``(id, ville_key, lieu_dit_key)``: the folded matching keys of each customer."""
    keyed = with_place_keys(customers)
    return keyed.select("id", F.col("_ville_key").alias("ville_key"), F.col("_lieu_key").alias("lieu_dit_key"))
