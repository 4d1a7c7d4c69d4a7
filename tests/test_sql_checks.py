"""Every analysis that SQL can state is compared with its SQL statement, run by DuckDB over the same tables.

The statements keep the literal joins and the full-row DISTINCTs, so they check the pre-aggregated and pruned
DataFrame plans independently. The odd sample holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import batch, casefiles, charges, comparisons, own_vehicle, quality, release, store, summaries, typos
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (own_vehicle, "fatal_no_airbag_makes_own_driver", None),
    (own_vehicle, "licensed_hit_and_run_vehicles", None),
    (own_vehicle, "top_state_crashes_without_female", None),
    (own_vehicle, "top_ethnicity_by_body_style_own_vehicle", None),
    (own_vehicle, "alcohol_crash_zips_distinct_crashes", None),
    (own_vehicle, "speeding_makes_charged_driver", None),
    (own_vehicle, "insured_high_damage_crashes_by_level", None),
    (summaries, "crash_rollup", None),
    (summaries, "crash_severity_classes", None),
    (summaries, "fatal_crashes_by_factor", None),
    (summaries, "hit_and_run_fatal_crashes", None),
    (summaries, "multi_vehicle_crashes", None),
    (summaries, "casualties_by_body_style", None),
    (summaries, "hit_and_run_share_by_plate_state", None),
    (summaries, "unlicensed_driver_share_by_state", None),
    (summaries, "damaged_property_frequency", None),
    (summaries, "injury_severity_by_gender", None),
    (summaries, "casualty_rollup_state_make", None),
    (summaries, "airbag_outcome_by_make", None),
    (summaries, "make_counts_normalized", None),
    (summaries, "top_charges", None),
    (summaries, "top_makes_per_body_style", None),
    (summaries, "licence_profile", None),
    (summaries, "hazmat_drivers_in_fatal_crashes", None),
    (summaries, "alcohol_positive_fatal_drivers_by_age", None),
    (summaries, "restraint_death_rates", None),
    (summaries, "motorcycle_helmet_outcomes", None),
    (quality, "duplicate_rows_by_table", None),
    (quality, "orphan_crash_ids", None),
    (quality, "null_profile", None),
    (quality, "label_variants", None),
    (quality, "units_without_person", None),
    (quality, "persons_without_vehicle", None),
    (quality, "repeat_vehicles", None),
    (quality, "validate_and_quarantine_persons", "VALIDATE_PERSONS_SQL"),
    (quality, "validate_and_quarantine_units", "VALIDATE_UNITS_SQL"),
    (batch, "load_and_clean_tables", None),
    (batch, "crash_report_batch", None),
    (release, "public_release_persons", None),
    (casefiles, "vehicle_case_files", None),
    (store, "keyed_crash_store", None),
    (typos, "make_typo_clusters", None),
    (charges, "speeding_excess_outcomes", None),
    (comparisons, "adjusted_casualties_by_make", None),
    (comparisons, "restraint_effect_same_vehicle", None),
    (comparisons, "fatal_factor_combinations", None),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_sample(spark, odd, module, name, sql):
    statement = getattr(module, sql or name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_over(odd), statement)
