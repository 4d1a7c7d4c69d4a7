"""Entry points that run one analysis over the tables stored under a base location.

Each job takes a ``SparkSession`` and the base location of an extract (``<base>/<table>.parquet``) and returns
the lazy result DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import (
    batch, casefiles, charges, comparisons, estimates, models, own_vehicle, quality, release, report, sketches, store, summaries,
    typos, weights)
from crashlens.session import work_dir
from crashlens.sources.tables import read_table, read_tables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def male_fatality_crashes(spark: SparkSession, base: str) -> DataFrame:
    return report.male_fatality_crashes(_t(spark, base, "primary_persons"))


def male_fatality_crash_list(spark: SparkSession, base: str) -> DataFrame:
    return report.male_fatality_crash_list(_t(spark, base, "primary_persons"))


def two_wheeler_count(spark: SparkSession, base: str) -> DataFrame:
    return report.two_wheeler_count(_t(spark, base, "units"))


def two_wheelers_by_style(spark: SparkSession, base: str) -> DataFrame:
    return report.two_wheelers_by_style(_t(spark, base, "units"))


def fatal_no_airbag_makes(spark: SparkSession, base: str) -> DataFrame:
    return report.fatal_no_airbag_makes(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def licensed_hit_and_run(spark: SparkSession, base: str) -> DataFrame:
    return report.licensed_hit_and_run(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def top_non_female_state(spark: SparkSession, base: str) -> DataFrame:
    return report.top_non_female_state(_t(spark, base, "primary_persons"))


def casualty_makes_3_to_5(spark: SparkSession, base: str) -> DataFrame:
    return report.casualty_makes_3_to_5(_t(spark, base, "units"))


def casualty_make_ranking(spark: SparkSession, base: str) -> DataFrame:
    return report.casualty_make_ranking(_t(spark, base, "units"))


def top_ethnicity_by_body_style(spark: SparkSession, base: str) -> DataFrame:
    return report.top_ethnicity_by_body_style(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def alcohol_crash_zips(spark: SparkSession, base: str) -> DataFrame:
    return report.alcohol_crash_zips(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def insured_high_damage_crashes(spark: SparkSession, base: str) -> DataFrame:
    return report.insured_high_damage_crashes(_t(spark, base, "damages"), _t(spark, base, "units"))


def common_colors_and_plate_states(spark: SparkSession, base: str) -> DataFrame:
    return report.common_colors_and_plate_states(_t(spark, base, "units"))


def speeding_makes(spark: SparkSession, base: str) -> DataFrame:
    return report.speeding_makes(
        _t(spark, base, "charges"), _t(spark, base, "primary_persons"), _t(spark, base, "units")
    )


def chart_series(spark: SparkSession, base: str) -> DataFrame:
    return report.chart_series(
        _t(spark, base, "charges"), _t(spark, base, "primary_persons"), _t(spark, base, "units")
    )


def fatal_no_airbag_makes_own_driver(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.fatal_no_airbag_makes_own_driver(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def licensed_hit_and_run_vehicles(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.licensed_hit_and_run_vehicles(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def top_state_crashes_without_female(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.top_state_crashes_without_female(_t(spark, base, "primary_persons"))


def top_ethnicity_by_body_style_own_vehicle(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.top_ethnicity_by_body_style_own_vehicle(
        _t(spark, base, "primary_persons"), _t(spark, base, "units")
    )


def alcohol_crash_zips_distinct_crashes(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.alcohol_crash_zips_distinct_crashes(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def speeding_makes_charged_driver(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.speeding_makes_charged_driver(
        _t(spark, base, "charges"), _t(spark, base, "primary_persons"), _t(spark, base, "units")
    )


def insured_high_damage_crashes_by_level(spark: SparkSession, base: str) -> DataFrame:
    return own_vehicle.insured_high_damage_crashes_by_level(_t(spark, base, "damages"), _t(spark, base, "units"))


def crash_rollup(spark: SparkSession, base: str) -> DataFrame:
    return summaries.crash_rollup(
        _t(spark, base, "units"), _t(spark, base, "primary_persons"), _t(spark, base, "charges"),
        _t(spark, base, "damages"),
    )


def crash_severity_classes(spark: SparkSession, base: str) -> DataFrame:
    return summaries.crash_severity_classes(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def fatal_crashes_by_factor(spark: SparkSession, base: str) -> DataFrame:
    return summaries.fatal_crashes_by_factor(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def hit_and_run_fatal_crashes(spark: SparkSession, base: str) -> DataFrame:
    return summaries.hit_and_run_fatal_crashes(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def multi_vehicle_crashes(spark: SparkSession, base: str) -> DataFrame:
    return summaries.multi_vehicle_crashes(_t(spark, base, "units"))


def casualties_by_body_style(spark: SparkSession, base: str) -> DataFrame:
    return summaries.casualties_by_body_style(_t(spark, base, "units"))


def hit_and_run_share_by_plate_state(spark: SparkSession, base: str) -> DataFrame:
    return summaries.hit_and_run_share_by_plate_state(_t(spark, base, "units"))


def unlicensed_driver_share_by_state(spark: SparkSession, base: str) -> DataFrame:
    return summaries.unlicensed_driver_share_by_state(_t(spark, base, "primary_persons"))


def damaged_property_frequency(spark: SparkSession, base: str) -> DataFrame:
    return summaries.damaged_property_frequency(_t(spark, base, "damages"))


def injury_severity_by_gender(spark: SparkSession, base: str) -> DataFrame:
    return summaries.injury_severity_by_gender(_t(spark, base, "primary_persons"))


def casualty_rollup_state_make(spark: SparkSession, base: str) -> DataFrame:
    return summaries.casualty_rollup_state_make(_t(spark, base, "units"))


def airbag_outcome_by_make(spark: SparkSession, base: str) -> DataFrame:
    return summaries.airbag_outcome_by_make(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def make_counts_normalized(spark: SparkSession, base: str) -> DataFrame:
    return summaries.make_counts_normalized(_t(spark, base, "units"))


def top_charges(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_charges(_t(spark, base, "charges"))


def top_makes_per_body_style(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_makes_per_body_style(_t(spark, base, "units"))


def licence_profile(spark: SparkSession, base: str) -> DataFrame:
    return summaries.licence_profile(_t(spark, base, "endorsements"), _t(spark, base, "restrictions"))


def hazmat_drivers_in_fatal_crashes(spark: SparkSession, base: str) -> DataFrame:
    return summaries.hazmat_drivers_in_fatal_crashes(
        _t(spark, base, "primary_persons"), _t(spark, base, "endorsements"), _t(spark, base, "units")
    )


def alcohol_positive_fatal_drivers_by_age(spark: SparkSession, base: str) -> DataFrame:
    return summaries.alcohol_positive_fatal_drivers_by_age(_t(spark, base, "primary_persons"))


def _all_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base)


def duplicate_rows_by_table(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_rows_by_table(_all_tables(spark, base))


def orphan_crash_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_crash_ids(_all_tables(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_profile(_all_tables(spark, base))


def label_variants(spark: SparkSession, base: str) -> DataFrame:
    return quality.label_variants(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def units_without_person(spark: SparkSession, base: str) -> DataFrame:
    return quality.units_without_person(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def persons_without_vehicle(spark: SparkSession, base: str) -> DataFrame:
    return quality.persons_without_vehicle(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def repeat_vehicles(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeat_vehicles(_t(spark, base, "units"))


def _validate_and_quarantine(spark: SparkSession, checked: DataFrame, table: str, out: str | None) -> DataFrame:
    """Write the validated rows (clean and quarantined partitions) and return what was written, valid rows with
    empty reasons."""
    path = quality.write_validated(checked, out or work_dir(spark, f"validated/{table}"))
    clean = quality.read_validated(checked, path, "clean").withColumn("reasons", F.array().cast("array<string>"))
    return clean.unionByName(quality.read_validated(checked, path, "quarantine"))


def validate_and_quarantine_persons(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    checked = quality.validate_persons(_t(spark, base, "primary_persons"))
    return _validate_and_quarantine(spark, checked, "primary_persons", out)


def validate_and_quarantine_units(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    checked = quality.validate_units(_t(spark, base, "units"))
    return _validate_and_quarantine(spark, checked, "units", out)


def load_and_clean_tables(spark: SparkSession, base: str, stage_root: str | None = None) -> DataFrame:
    return batch.load_and_clean_tables(spark, base, stage_root or work_dir(spark, "staged"))


def crash_report_batch(spark: SparkSession, base: str, output_root: str | None = None) -> DataFrame:
    config = batch.ReportConfig(input_base=base, output_root=output_root or work_dir(spark, "report"))
    return batch.run_report(spark, config)


def vin_crash_components(spark: SparkSession, base: str) -> DataFrame:
    return quality.vin_crash_components(_t(spark, base, "units"))


def approx_distinct_crashes_by_make(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_distinct_crashes_by_make(_t(spark, base, "units"))


def approx_frequent_makes(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_frequent_makes(_t(spark, base, "units"))


def approx_age_quantiles_by_person_type(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_age_quantiles_by_person_type(_t(spark, base, "primary_persons"))


def sampled_casualty_totals(spark: SparkSession, base: str) -> DataFrame:
    return estimates.sampled_casualty_totals(_t(spark, base, "units"))


def charge_text_categories(spark: SparkSession, base: str) -> DataFrame:
    return charges.charge_text_categories(_t(spark, base, "charges"))


def charge_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return charges.category_counts(_t(spark, base, "charges"))


def fatality_risk_model(spark: SparkSession, base: str) -> DataFrame:
    return models.fatality_risk_model(_t(spark, base, "units"), _t(spark, base, "primary_persons"))


def injury_severity_model(spark: SparkSession, base: str) -> DataFrame:
    return models.injury_severity_model(
        *[_t(spark, base, name) for name in ("primary_persons", "units", "reviewed_persons", "reviewed_units")])


def restraint_death_rates(spark: SparkSession, base: str) -> DataFrame:
    return summaries.restraint_death_rates(_t(spark, base, "primary_persons"))


def motorcycle_helmet_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return summaries.motorcycle_helmet_outcomes(_t(spark, base, "primary_persons"), _t(spark, base, "units"))


def public_release_persons(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return release.write_public_release(spark, _t(spark, base, "primary_persons"), out or work_dir(spark, "public-release"))


def vehicle_case_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    tables = [_t(spark, base, t) for t in ("units", "primary_persons", "charges", "endorsements", "restrictions")]
    return casefiles.write_case_files(spark, casefiles.vehicle_case_files(*tables), out or work_dir(spark, "case-files"))


def keyed_crash_store(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return store.build_keyed_store(spark, read_tables(spark, base), out or work_dir(spark, "keyed-store"))


def distinct_crash_sketches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return sketches.distinct_crash_sketches(spark, _t(spark, base, "units"), out or work_dir(spark, "crash-sketches"))


def make_typo_clusters(spark: SparkSession, base: str) -> DataFrame:
    return typos.make_typo_clusters(_t(spark, base, "units"))


def adjusted_casualties_by_make(spark: SparkSession, base: str) -> DataFrame:
    return comparisons.adjusted_casualties_by_make(_t(spark, base, "units"))


def restraint_effect_same_vehicle(spark: SparkSession, base: str) -> DataFrame:
    return comparisons.restraint_effect_same_vehicle(_t(spark, base, "reviewed_persons"))


def death_rate_intervals_by_make(spark: SparkSession, base: str) -> DataFrame:
    return comparisons.death_rate_intervals_by_make(_t(spark, base, "reviewed_units"))


def fatal_factor_combinations(spark: SparkSession, base: str) -> DataFrame:
    return comparisons.fatal_factor_combinations(_t(spark, base, "units"))


def speeding_excess_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return charges.speeding_excess_outcomes(_t(spark, base, "charges"), _t(spark, base, "units"))


def reviewed_vehicle_weights(spark: SparkSession, base: str) -> DataFrame:
    return weights.reviewed_vehicle_weights(_t(spark, base, "reviewed_units"), _t(spark, base, "units"))


def fatality_risk_model_metrics(spark: SparkSession, base: str) -> DataFrame:
    return models.fatality_risk_model_metrics(_t(spark, base, "reviewed_units"), _t(spark, base, "reviewed_persons"))
