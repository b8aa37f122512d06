"""Named jobs over a folder of stored tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler calls. Jobs that the enrichment
defines as writing a table (geocodes, age estimates, area profile) also write
it, replacing the earlier one, plus its CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators import demographics, geocode as geo_ops, lookups
from geoenrich.plans import reports as rp
from geoenrich.functions.codes import repair_insee
from geoenrich.functions.text import fold_first_name, split_full_name
from geoenrich.operators.joins import lookup_join
from geoenrich.session import materialize, output_root
from geoenrich.sources import tables as T

# Year ages and birth years are computed for.
AS_OF_YEAR = 2023
REPORT_YEAR = rp.DEFAULT_REPORT_YEAR


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_fact_table(spark, folder, T.CUSTOMERS)


def geocoded(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Geocoded customers (not written)."""
    return geo_ops.geocode(
        _customers(spark, folder),
        T.read_table(spark, folder, T.POSTCODES),
        T.read_table(spark, folder, T.IRIS_AREAS),
        **options,
    )


def estimates(spark: SparkSession, folder: str, geo: DataFrame | None = None, fold_lookup_names: bool = False, **options) -> DataFrame:
    """Age and sex estimates of the customers (not written)."""
    customers = _customers(spark, folder)
    demographics.check_columns(
        customers, options.get("first_name", "prenom"), options.get("declared_sex"), options.get("declared_age")
    )
    if geo is None:
        geo = geo_ops.geocode(
            customers, T.read_table(spark, folder, T.POSTCODES), T.read_table(spark, folder, T.IRIS_AREAS)
        )
        # Matched and unmatched customers both need the geocodes: compute them once, without the other columns.
        geo = materialize(geo.select("id_client", *demographics.GEO_COLUMNS))
    area_ages = lookups.area_mean_ages(T.read_table(spark, folder, T.AREA_DEMOGRAPHICS))
    name_ages = lookups.first_name_mean_ages(
        T.read_table(spark, folder, T.FIRST_NAMES), AS_OF_YEAR, fold_names=fold_lookup_names
    )
    return demographics.estimate_age_sex(customers, geo, area_ages, name_ages, as_of_year=AS_OF_YEAR, **options)


def _write_enriched(df: DataFrame, name: str) -> DataFrame:
    kept = T.keep(df)  # the rows of this run, whoever replaces the table next
    T.replace_table(kept, name)
    T.write_csv(kept, T.csv_path(df.sparkSession, name), compress=True)
    return kept


# --- geocoding ----------------------------------------------------------------------------


def geocode_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Commune code, IRIS code and match quality per customer; written as ``enriched_clients``."""
    return _write_enriched(geocoded(spark, folder), "enriched_clients")


def geocode_all_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Geocodes keeping all thirteen role columns, contact details included."""
    return geocoded(spark, folder, roles={r: r for r in geo_ops.ROLES})


def geocode_contacts_split_names(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts with title, first and last name split from one field, then geocoded."""
    contacts = T.read_fact_table(spark, folder, T.CONTACTS)
    return geo_ops.geocode(
        contacts, T.read_table(spark, folder, T.POSTCODES), T.read_table(spark, folder, T.IRIS_AREAS), split_name=True
    )


def geocode_customers_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Geocodes against de-duplicated lookups: exactly one row per customer."""
    return geocoded(spark, folder, first_match=True, carry=("id",))


def full_name_split(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, gender, prenom, nom)`` split from each contact's full-name field."""
    contacts = T.read_table(spark, folder, T.CONTACTS)
    gender, first, last = split_full_name(F.col("nom"))
    return contacts.select("id", gender.alias("gender"), first.alias("prenom"), last.alias("nom"))


def fold_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, ville_key, lieu_dit_key)``: the folded matching keys of each customer."""
    return geo_ops.place_keys(_customers(spark, folder).select("id", "ville", "lieu_dit"))


def repair_insee_codes(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, code_commune_insee, c_insee)`` with lost leading zeros restored."""
    refcp = T.read_table(spark, folder, T.POSTCODES)
    return refcp.select("id", "code_commune_insee", repair_insee(F.col("code_commune_insee")).alias("c_insee"))


def match_commune(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, refcp_id, c_insee)`` per customer and matching postcode row."""
    return geo_ops.match_commune_rows(_customers(spark, folder), T.read_table(spark, folder, T.POSTCODES))


def match_iris(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, refcp_id, iris_id, c_insee, code_iris, c_iris)`` after both matches."""
    return geo_ops.match_iris_rows(
        _customers(spark, folder), T.read_table(spark, folder, T.POSTCODES), T.read_table(spark, folder, T.IRIS_AREAS)
    )


def geocode_match_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded rows and their share per match quality."""
    geo = geocoded(spark, folder)
    total = geo.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (
        geo.groupBy("c_qualite_iris")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("share", F.col("rows") / total)
        .orderBy("c_qualite_iris")
    )


def geocode_quality_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per postcode département (first two digits of the 5-digit postcode, three overseas): geocoded rows by match quality.

    Columns: departement (NULL for a missing postcode), rows, area_matched,
    commune_only, unmatched, and matched_share (rows with a commune over rows).
    """
    geo = geocoded(spark, folder)
    postcode = F.lpad(F.col("cp").cast("string"), 5, "0")
    dept = F.regexp_extract(postcode, "^(9[78].|..)", 1)
    return (
        geo.groupBy(dept.alias("departement"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("c_qualite_iris") == 1).alias("area_matched"),
            F.count_if(F.col("c_qualite_iris") == 2).alias("commune_only"),
            F.count_if(F.col("c_qualite_iris") == 8).alias("unmatched"),
        )
        .withColumn("matched_share", (F.col("area_matched") + F.col("commune_only")) / F.col("rows"))
        .orderBy("departement")
    )


def unmatched_address_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Postcode and town spellings that matched no commune, with their customer counts."""
    geo = geocoded(spark, folder)
    return (
        geo.where(F.col("c_qualite_iris") == 8)
        .groupBy("cp", "ville")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), "cp", "ville")
    )


def export_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the geocoded customers as CSV and read the folder back as text."""
    geo = geocoded(spark, folder)
    path = T.csv_path(spark, "enriched_clients_export")
    T.write_csv(geo, path)
    return T.read_csv_text(spark, path, geo.columns)


# --- age and sex --------------------------------------------------------------------------


def estimate_age_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Age, birth year, sex, flag and confidence per customer; written as ``age_sexe_results``."""
    return _write_enriched(estimates(spark, folder), "age_sexe_results")


def estimate_age_sex_by_client_key(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates with geocodes attached on the business customer number."""
    return estimates(spark, folder, client_key="id_client")


def estimate_age_sex_declared_age(spark: SparkSession, folder: str) -> DataFrame:
    """Declared ages taken as they are, with birth year, flag 1 and label."""
    return estimates(spark, folder, declared_age="age_declare")


def estimate_age_sex_global_shrink(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates pulled halfway towards the mean age of all rows."""
    return estimates(spark, folder, shrink_to="all")


def estimate_age_sex_group_shrink(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates pulled halfway towards the mean age of the same town."""
    return estimates(spark, folder, shrink_to="ville")


def estimate_age_sex_folded_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates with accents folded on both sides of the first-name lookup."""
    return estimates(spark, folder, fold_lookup_names=True)


def estimate_age_sex_declared_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates keeping a declared H/F sex and carrying the stored sex column."""
    return estimates(spark, folder, declared_sex="sexe")


def estimate_age_sex_null_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates with no birth year where no age could be estimated."""
    return estimates(spark, folder, null_birth_year=True)


def confidence_label_by_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Five-level confidence of each estimate by the evidence behind it."""
    return demographics.evidence_labels(estimates(spark, folder))


def attach_geocodes_by_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Geocodes attached to raw customers by load row number against business number."""
    customers = _customers(spark, folder)
    geo = geo_ops.geocode(customers, T.read_table(spark, folder, T.POSTCODES), T.read_table(spark, folder, T.IRIS_AREAS))
    return demographics.geocodes_by_row_id(customers, geo)


def area_mean_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean resident age of each area code."""
    return lookups.area_mean_ages(T.read_table(spark, folder, T.AREA_DEMOGRAPHICS))


def first_name_mean_age(spark: SparkSession, folder: str) -> DataFrame:
    """Typical age of bearers of each first name (years with births, unweighted)."""
    return lookups.first_name_mean_ages(T.read_table(spark, folder, T.FIRST_NAMES), AS_OF_YEAR)


def first_name_mean_age_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age of bearers of each first name, weighted by births."""
    return lookups.first_name_mean_ages(T.read_table(spark, folder, T.FIRST_NAMES), AS_OF_YEAR, weighted=True)


def fold_first_names(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, prenom_key)`` per customer."""
    return demographics.first_name_keys(_customers(spark, folder))


def sex_from_first_name(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, sexe, prenom, e_sexe)``: declared sex, else the last letter of the first name."""
    return demographics.sex_from_first_names(_customers(spark, folder))


def sex_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, civilite, sexe)``: sex read from the title."""
    return demographics.sex_from_titles(_customers(spark, folder))


# --- area profile -------------------------------------------------------------------------


# --- reports ------------------------------------------------------------------------------


def _deliver(spark: SparkSession, report: rp.Report) -> DataFrame:
    """Write the report's summary and detail extract; return the summary."""
    rp.write_report(report, f"{output_root(spark)}/reports/single", count=False)
    return report.summary


def _stored_geocodes(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return materialize(geocoded(spark, folder).select(*columns or "*"))


def _stored_estimates(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return materialize(estimates(spark, folder).select(*columns or "*"))


def report_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per title as written, most frequent first. Writes the summary and its detail extract."""
    return _deliver(spark, rp.title_counts(_stored_geocodes(spark, folder, "civilite", "nom", "prenom")))


def report_town_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per town as written, most frequent first. Writes the summary and its detail extract."""
    return _deliver(spark, rp.town_counts(_stored_geocodes(spark, folder, "ville", "nom", "prenom")))


def report_sex_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per title-derived sex. Writes the summary and its detail extract."""
    return _deliver(spark, rp.sex_shares(_stored_geocodes(spark, folder, "civilite")))


def report_sex_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per town and title-derived sex, both sexes always present. Writes the summary and its detail extract."""
    return _deliver(spark, rp.sex_by_town(_stored_geocodes(spark, folder, "ville", "civilite")))


def report_insee_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per matched commune code, most frequent first. Writes the summary and its detail extract."""
    return _deliver(spark, rp.insee_counts(_stored_geocodes(spark, folder, "c_insee")))


def report_insee_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of matched customers per commune code. Writes the summary and its detail extract."""
    return _deliver(spark, rp.insee_shares(_stored_geocodes(spark, folder, "c_insee")))


def report_town_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers per town as written. Writes the summary and its detail extract."""
    return _deliver(spark, rp.town_shares(_stored_geocodes(spark, folder, "ville")))


def report_age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per age in years (report year minus birth year). Writes the summary and its detail extract."""
    return _deliver(spark, rp.age_distribution(_stored_estimates(spark, folder, "e_annee_naissance"), REPORT_YEAR))


def report_mean_age_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age per town. Writes the summary and its detail extract."""
    return _deliver(spark, rp.mean_age_by_town(_stored_estimates(spark, folder, "ville", "e_annee_naissance"), REPORT_YEAR))


def report_age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per 20-year age band, empty bands listed. Writes the summary and its detail extract."""
    return _deliver(spark, rp.age_band_counts(_stored_estimates(spark, folder, "e_annee_naissance"), REPORT_YEAR))


def report_mean_age_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age per value of the output sex column. Writes the summary and its detail extract."""
    return _deliver(spark, rp.mean_age_by_sex(_stored_estimates(spark, folder, "sexe", "e_annee_naissance"), REPORT_YEAR))


def report_mean_age_by_estimated_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Mean age per estimated sex. Writes the summary and its detail extract."""
    return _deliver(spark, rp.mean_age_by_sex(_stored_estimates(spark, folder, "e_sexe", "e_annee_naissance"), REPORT_YEAR, group="e_sexe"))


def _report_bundle(spark: SparkSession, built: list[rp.Report], folder_name: str) -> DataFrame:
    """Write each report's summary and detail; list them with their row counts."""
    out = f"{output_root(spark)}/reports/{folder_name}"
    summary_counts = rp.write_reports(built, out)
    rows = []
    for report, summary_rows in zip(built, summary_counts):
        detail_rows = spark.read.options(**T.CSV_OPTIONS).option("multiLine", "true").csv(f"{out}/{report.name}/detail").count()
        rows.append((report.name, report.sheet, report.chart, summary_rows, detail_rows))
    return spark.createDataFrame(
        rows, "report string, sheet string, chart string, summary_rows bigint, detail_rows bigint"
    )


def customer_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The seven customer summaries with detail extracts, written under ``reports/customers``."""
    geo = _stored_geocodes(spark, folder)
    return _report_bundle(spark, [make(geo) for make in rp.CUSTOMER_REPORTS], "customers")


def age_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The four age summaries with detail extracts, written under ``reports/ages``."""
    est = _stored_estimates(spark, folder)
    return _report_bundle(spark, [make(est, REPORT_YEAR) for make in rp.AGE_REPORTS], "ages")



# --- customer base ------------------------------------------------------------------------


def first_name_sex_from_births(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's sex by the births of each sex under the first name; unisex and evenly split names stay open."""
    births = T.read_table(spark, folder, T.BIRTHS_BY_SEX).groupBy(fold_first_name(F.col("prenom")).alias("name_key")).agg(
        *[F.coalesce(F.sum(F.when(F.col("sexe") == code, F.col("nombre"))), F.lit(0)).alias(sex) for sex, code in (("men", 1), ("women", 2))]
    )
    unisex = T.read_table(spark, folder, T.FIRST_NAMES).where(F.col("top_unisex") == 1).select(
        fold_first_name(F.col("prenom")).alias("name_key"), F.lit(True).alias("unisex")
    ).distinct()
    customers = _customers(spark, folder).select("id", "prenom", "sexe", fold_first_name(F.col("prenom")).alias("name_key"))
    known = lookup_join(lookup_join(customers, births, "name_key"), unisex, "name_key")
    by_births = F.when(F.col("women") > F.col("men"), F.lit("F")).when(F.col("men") > F.col("women"), F.lit("M"))
    return known.select(
        "id", "prenom", "sexe",
        F.when(F.col("sexe").isin("H", "F"), F.col("sexe")).when(F.col("unisex").isNull(), by_births).alias("e_sexe"),
        F.when(F.col("women") + F.col("men") > 0, F.col("women") / (F.col("women") + F.col("men"))).alias("part_femmes"),
    )


def report_confidence_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per town and confidence label of their age estimate. Writes the summary and its detail extract."""
    return _deliver(spark, rp.confidence_by_town(_stored_estimates(spark, folder, "ville", "indice_conf_age")))


def area_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers against residents in every area, areas without customers included."""
    customers = geocoded(spark, folder, first_match=True).groupBy("codgeo").agg(F.count("*").alias("customers"))
    areas = T.read_table(spark, folder, T.AREA_DEMOGRAPHICS).groupBy("codgeo").agg(
        F.min_by((F.col("f") + F.col("m")).cast("double"), F.col("id")).alias("residents")
    )
    return areas.join(customers, "codgeo", "left").select(
        "codgeo", "residents",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.when(F.col("residents") != 0, 1000 * F.coalesce("customers", F.lit(0)) / F.col("residents")).alias("per_1000"),
    )
