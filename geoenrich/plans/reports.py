"""The eighteen report datasets: a small summary table plus a detail extract each.

Customer reports read the geocoded rows, age reports the age and sex
estimates, area reports the rows with the area profile attached. Each
customer row counts once, so an area weighs as much as its customers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.operators import summaries
from geoenrich.sources.tables import write_csv


@dataclass(frozen=True)
class Report:
    """A summary table, its detail extract and how to chart it."""

    name: str
    sheet: str
    chart: str
    summary: DataFrame
    detail: DataFrame


# Year the age reports count ages from.
DEFAULT_REPORT_YEAR = 2023


def _title_sex(df: DataFrame) -> DataFrame:
    return df.withColumn("sexe", people.sex_from_title(F.col("civilite")))


def _with_age(estimates: DataFrame, report_year: int) -> DataFrame:
    return estimates.withColumn("age", (F.lit(report_year) - F.col("e_annee_naissance")).cast("int"))


# --- customer reports: input is the geocoded rows -----------------------------------------


def title_counts(geo: DataFrame) -> Report:
    return Report("report_title_counts", "Stats de Sexe", "column",
                  summaries.frequency(geo, "civilite"), geo.select("civilite", "nom", "prenom"))


def town_counts(geo: DataFrame) -> Report:
    return Report("report_town_counts", "Stats de Ville", "column",
                  summaries.frequency(geo, "ville"), geo.select("ville", "nom", "prenom"))


def sex_shares(geo: DataFrame) -> Report:
    sexed = _title_sex(geo)
    return Report("report_sex_shares", "Pourcentage Sexe", "pie",
                  summaries.share(sexed, "sexe", "sexe"), sexed.select("sexe"))


def sex_by_town(geo: DataFrame) -> Report:
    sexed = _title_sex(geo)
    summary = summaries.cross_count(sexed, "ville", F.col("sexe"), ("Femme", "Homme"), ("femme", "homme"))
    return Report("report_sex_by_town", "Sexe par Ville (Counts)", "column", summary, sexed.select("ville", "sexe"))


def insee_counts(geo: DataFrame) -> Report:
    return Report("report_insee_counts", "Stats par Code INSEE", "column",
                  summaries.frequency(geo, "c_insee", "code_insee"), geo.select("c_insee"))


def insee_shares(geo: DataFrame) -> Report:
    return Report("report_insee_shares", "Répartition Code INSEE", "pie",
                  summaries.share(geo, "c_insee", "code_insee"), geo.select("c_insee"))


def town_shares(geo: DataFrame) -> Report:
    return Report("report_town_shares", "Répartition par Ville", "pie",
                  summaries.share(geo, "ville", "ville"), geo.select("ville"))


# --- age reports: input is the age and sex estimates --------------------------------------


def age_distribution(est: DataFrame, report_year: int = DEFAULT_REPORT_YEAR) -> Report:
    aged = _with_age(est, report_year)
    return Report("report_age_distribution", "Distribution Âge", "column",
                  summaries.frequency(aged, "age", by_key=True), aged.select("age"))


def mean_age_by_town(est: DataFrame, report_year: int = DEFAULT_REPORT_YEAR) -> Report:
    aged = _with_age(est, report_year)
    return Report("report_mean_age_by_town", "Moyenne Âge par Ville", "column",
                  summaries.group_mean(aged, "ville", "age", "moyenne_age"), aged.select("ville", "age"))


def age_band_counts(est: DataFrame, report_year: int = DEFAULT_REPORT_YEAR) -> Report:
    aged = _with_age(est, report_year).withColumn("tranche_age", people.age_band(F.col("age")))
    labels = [label for label, _, _ in people.AGE_BANDS]
    summary = summaries.band_counts(aged, F.col("tranche_age"), labels, "tranche_age")
    return Report("report_age_band_counts", "Répartition Tranche Âge", "bar", summary, aged.select("tranche_age"))


def mean_age_by_sex(est: DataFrame, report_year: int = DEFAULT_REPORT_YEAR, group: str = "sexe") -> Report:
    """Mean age per value of ``group``: the output sex column by default, or ``e_sexe``."""
    aged = _with_age(est, report_year)
    name = "report_mean_age_by_sex" if group == "sexe" else "report_mean_age_by_estimated_sex"
    return Report(name, "Âge Moyen par Sexe", "column",
                  summaries.group_mean(aged, group, "age", "age_moyen"), aged.select(group, "age"))


def confidence_by_town(est: DataFrame) -> Report:
    """Customers per town and confidence label; rows without a town are left out."""
    summary = est.where(F.col("ville").isNotNull()).groupBy("ville", "indice_conf_age").agg(F.count("*").alias("customers"))
    summary = summary.orderBy("ville", "indice_conf_age")
    return Report("report_confidence_by_town", "Confiance Âge par Ville", "column", summary, est.select("ville", "indice_conf_age"))


# --- area reports: input is the geocoded rows with the area profile -----------------------


def mean_income_by_town(prof: DataFrame) -> Report:
    return Report("report_mean_income_by_town", "Moyenne Revenu par Ville", "column",
                  summaries.group_mean(prof, "ville", "rev", "moyenne_revenu"), prof.select("ville", "rev"))


def housing_totals(prof: DataFrame) -> Report:
    cols = ["propr", "locat", "locat_hlm"]
    return Report("report_housing_totals", "Répartition Type Logement", "bar",
                  summaries.column_totals(prof, cols, "type_logement"), prof.select(*cols))


def housing_quality_by_commune(prof: DataFrame) -> Report:
    return Report("report_housing_quality_by_commune", "Qualité Logement par Commune", "column",
                  summaries.group_mean(prof, "nom_de_la_commune", "c_indice_qualite_logement", "qualite_logement_moyenne"),
                  prof.select("nom_de_la_commune", "c_indice_qualite_logement"))


def education_totals(prof: DataFrame) -> Report:
    cols = ["et_niv0", "et_niv1", "et_niv2"]
    return Report("report_education_totals", "Répartition Niveau Éducation", "column",
                  summaries.column_totals(prof, cols, "niveau_education"), prof.select(*cols))


def single_parent_by_commune(prof: DataFrame) -> Report:
    return Report("report_single_parent_by_commune", "Familles Monoparentales", "column",
                  summaries.group_mean(prof, "nom_de_la_commune", "tx_fammono", "taux_familles_monoparentales"),
                  prof.select("nom_de_la_commune", "tx_fammono"))


def couple_totals(prof: DataFrame) -> Report:
    cols = ["tx_coupsenf", "tx_coupaenf"]
    return Report("report_couple_totals", "Répartition Type Couple", "bar",
                  summaries.column_totals(prof, cols, "type_couple"), prof.select(*cols))


def income_quality_by_town(prof: DataFrame) -> Report:
    return Report("report_income_quality_by_town", "Qualité Revenu par Ville", "column",
                  summaries.group_mean(prof, "ville", "c_indice_qualite_rev", "qualite_revenu_moyenne"),
                  prof.select("ville", "c_indice_qualite_rev"))


CUSTOMER_REPORTS: tuple[Callable[[DataFrame], Report], ...] = (
    title_counts, town_counts, sex_shares, sex_by_town, insee_counts, insee_shares, town_shares,
)
AGE_REPORTS: tuple[Callable[..., Report], ...] = (age_distribution, mean_age_by_town, age_band_counts, mean_age_by_sex)
AREA_REPORTS: tuple[Callable[[DataFrame], Report], ...] = (
    mean_income_by_town, housing_totals, housing_quality_by_commune, education_totals,
    single_parent_by_commune, couple_totals, income_quality_by_town,
)


def write_report(report: Report, folder: str, count: bool = True) -> int | None:
    """Write the summary and the detail extract as CSV folders under ``folder/<name>``.

    Returns the number of summary rows written, read back from the files, unless ``count`` is off.
    """
    rows = write_csv(report.summary, f"{folder}/{report.name}/summary", count)
    write_csv(report.detail, f"{folder}/{report.name}/detail", compress=True)
    return rows


def write_reports(reports: list[Report], folder: str, concurrent_jobs: int = 4) -> list[int]:
    """Write several reports, submitting up to ``concurrent_jobs`` Spark jobs at a time.

    Report jobs are small next to a cluster; running a few at once keeps the
    executors busy. None is started after one has failed. Returns the summary row counts in the order given.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        written = [pool.submit(write_report, r, folder) for r in reports]
        finished = wait(written, return_when=FIRST_EXCEPTION).done
        failed = next((f for f in finished if f.exception()), None)
        if failed is not None:
            pool.shutdown(cancel_futures=True)
            failed.result()
        return [f.result() for f in written]
