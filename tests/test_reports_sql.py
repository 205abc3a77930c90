"""Every report whose result plain SQL can state, against its DuckDB statement.

Each job runs on the sf0.01 tables and on the odd tables (NULLs, repeated
rows and repeated keys).
"""

import pytest

from layerkit.plans import arrival_reports as ar
from layerkit.plans import demand, gold, oracles, patterns, ports, silver, weather
from tests.helpers import assert_matches_sql

CASES = [
    (ar.arrivals_duplicate_cicid, "arrivals_duplicate_cicid"),
    (ar.arrivals_distinct_rows, "arrivals_distinct_rows"),
    (ar.arrivals_drop_incomplete, "arrivals_drop_incomplete"),
    (ar.arrival_date_range, "arrival_date_range"),
    (ar.arrivals_age_gender_profile, "arrivals_age_gender_profile"),
    (ar.late_filed_arrivals, "late_filed_arrivals"),
    (ar.table_shapes, "table_shapes"),
    (ar.arrivals_monthly_by_port, "arrivals_monthly_by_port"),
    (ar.departure_match_rate, "departure_match_rate"),
    (ar.stay_length_by_visa, "stay_length_by_visa"),
    (ar.stay_length_by_country, "stay_length_by_country"),
    (ar.top_ports_by_month, "top_ports_by_month"),
    (ar.origin_residence_mismatch, "origin_residence_mismatch"),
    (ar.gold_unmatched_cities, "gold_unmatched_cities"),
    (ar.decode_loss_summary, "decode_loss_summary"),
    (ar.unmatched_code_values, "unmatched_code_values"),
    (ar.city_arrival_rate, "city_arrival_rate"),
    (ar.gold_state_monthly_rollup, "gold_state_monthly_rollup"),
    (ar.demographics_duplicate_keys, "demographics_duplicate_keys"),
    (ar.demographics_population_conflicts, "demographics_population_conflicts"),
    (ports.lookup_label_collisions, "lookup_label_collisions"),
    (ports.port_label_split, "port_label_split"),
    (ports.port_iata_clash, "port_iata_clash"),
    (ports.port_airport_candidates, "port_airport_candidates"),
    (ports.airport_by_iata, "airport_by_iata"),
    (ports.label_blocks_extract, "label_blocks_extract"),
    (weather.weather_city_ambiguity, "weather_city_ambiguity"),
    (weather.us_station_coverage, "us_station_coverage"),
    (weather.temperature_anomalies, "temperature_anomalies"),
    (weather.temperature_gap_fill, "temperature_gap_fill"),
    (weather.arrivals_with_climate_normals, "arrivals_with_climate_normals"),
    (gold.gold_arrivals_weather, "gold_arrivals_weather"),
    (silver.silver_temperatures_build, "silver_temperatures"),
    (demand.visitors_present_daily, "visitors_present_daily"),
    (demand.city_arrivals_temperature, "city_arrivals_temperature"),
    (ports.port_city_recovery, "port_city_recovery"),
    (ar.port_visa_mix, "port_visa_mix"),
    (ar.visa_overstays, "visa_overstays"),
    (gold.gold_monthly_partitioned_publish, "gold_monthly_partitioned"),
    (weather.gold_latest_temperature, "gold_latest_temperature"),
    (gold.gold_subtotals, "gold_subtotals"),
    (patterns.returning_travellers, "returning_travellers"),
    (patterns.lost_arrival_patterns, "lost_arrival_patterns"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql(spark, landing, duck, job, sql):
    assert_matches_sql(job(spark, landing), duck, oracles.statement(sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_landing, odd_duck, job, sql):
    assert_matches_sql(job(spark, odd_landing), odd_duck, oracles.statement(sql))
