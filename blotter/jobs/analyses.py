"""Registry of the analyses that run on a folder of raw tables, keyed by CLI name."""

from blotter.census.geojson import (
    census_all_properties,
    census_geojson_flatten,
    census_property_discovery,
)
from blotter.census.income import (
    community_income_per_resident,
    income_crime_correlation,
    income_decile_crime_rates,
    zip_crime_rates,
)
from blotter.census.outlines import zip_outline_dissolve
from blotter.census.placement import (
    high_crime_block_regions,
    incident_census_block,
    location_nearest_block,
)
from blotter.census.shapes import block_adjacency, block_area_density
from blotter.changes.census_revisions import census_revision_merge
from blotter.changes.feed import incident_status_history
from blotter.changes.incident_table import crime_updates_merge
from blotter.changes.monthly_counts import top_months_incremental_refresh
from blotter.changes.resolution import report_resolution_curve
from blotter.estimates.addresses import (
    approx_distinct_addresses,
    approx_frequent_addresses,
)
from blotter.estimates.distances import (
    approx_nearest_station,
    approx_station_distance_quantiles,
)
from blotter.estimates.sampling import approx_street_share
from blotter.jobs.comparisons import (
    nearest_station_join_comparison,
    zip_income_join_comparison,
)
from blotter.jobs.conversion import crime_typed_table
from blotter.maps.clusters import hotspot_density_clusters
from blotter.maps.surfaces import (
    grid_hotspot_scores,
    incident_density_surface,
    map_tile_counts,
)
from blotter.models.contagion import (
    near_repeat_contagion_kernel,
    near_repeat_contagion_model,
)
from blotter.models.forecasts import area_monthly_forecast, hotspot_forecast
from blotter.models.income import zip_income_regression
from blotter.models.nowcast import monthly_total_nowcast
from blotter.models.outbreaks import space_time_cluster_scan
from blotter.models.premises import street_premises_classifier
from blotter.models.profiles import district_time_profiles
from blotter.quality.coordinates import coordinate_fault_impact
from blotter.quality.csv_lines import crime_csv_header_drift, crime_csv_parse
from blotter.quality.duplicates import double_entered_reports, repeated_incident_ids
from blotter.quality.profile import crime_column_profile, report_drop_audit
from blotter.quality.repairs import incident_dates_normalize, missing_coordinates_fill
from blotter.quality.zip_coverage import zip_coverage_reconcile
from blotter.reports.nearest_station import (
    incident_nearest_station,
    nearest_station_summary,
)
from blotter.reports.street_share import street_share_by_period, street_share_user_rule
from blotter.reports.top_months import (
    incidents_per_month,
    top_months_per_year,
    top_months_per_year_sql,
)
from blotter.reports.zip_income import (
    zip_income_per_capita,
    zip_income_per_capita_strict,
    zip_income_preview,
    zip_population_totals,
)
from blotter.stations.catchments import (
    station_catchment_population,
    station_street_share_by_period,
    station_top_months,
)
from blotter.stations.coverage import (
    booked_versus_nearest_division,
    location_three_nearest_divisions,
    station_closure_impact,
    station_radius_counts,
)
from blotter.stations.districts import balanced_patrol_districts
from blotter.stations.service_areas import station_overland_service_areas
from blotter.stations.siting import (
    area_best_station_site,
    new_station_sites,
    station_relocation_rounds,
)
from blotter.trends.concentration import address_concentration
from blotter.trends.methods import frequent_method_sets
from blotter.trends.near_repeats import near_repeat_incidents
from blotter.trends.periods import (
    street_share_subtotals,
    top_premises_by_period,
    weekday_hour_profile,
)
from blotter.trends.series import (
    area_monthly_trend,
    district_daily_spikes,
    repeat_address_episodes,
    report_delay_percentiles,
)

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        census_all_properties,
        census_geojson_flatten,
        census_property_discovery,
        community_income_per_resident,
        income_crime_correlation,
        income_decile_crime_rates,
        zip_crime_rates,
        zip_outline_dissolve,
        high_crime_block_regions,
        incident_census_block,
        location_nearest_block,
        block_adjacency,
        block_area_density,
        census_revision_merge,
        incident_status_history,
        crime_updates_merge,
        top_months_incremental_refresh,
        report_resolution_curve,
        approx_distinct_addresses,
        approx_frequent_addresses,
        approx_nearest_station,
        approx_station_distance_quantiles,
        approx_street_share,
        nearest_station_join_comparison,
        zip_income_join_comparison,
        crime_typed_table,
        hotspot_density_clusters,
        grid_hotspot_scores,
        incident_density_surface,
        map_tile_counts,
        near_repeat_contagion_kernel,
        near_repeat_contagion_model,
        area_monthly_forecast,
        hotspot_forecast,
        zip_income_regression,
        monthly_total_nowcast,
        space_time_cluster_scan,
        street_premises_classifier,
        district_time_profiles,
        coordinate_fault_impact,
        crime_csv_header_drift,
        crime_csv_parse,
        double_entered_reports,
        repeated_incident_ids,
        crime_column_profile,
        report_drop_audit,
        incident_dates_normalize,
        missing_coordinates_fill,
        zip_coverage_reconcile,
        incident_nearest_station,
        nearest_station_summary,
        street_share_by_period,
        street_share_user_rule,
        incidents_per_month,
        top_months_per_year,
        top_months_per_year_sql,
        zip_income_per_capita,
        zip_income_per_capita_strict,
        zip_income_preview,
        zip_population_totals,
        station_catchment_population,
        station_street_share_by_period,
        station_top_months,
        booked_versus_nearest_division,
        location_three_nearest_divisions,
        station_closure_impact,
        station_radius_counts,
        balanced_patrol_districts,
        station_overland_service_areas,
        area_best_station_site,
        new_station_sites,
        station_relocation_rounds,
        address_concentration,
        frequent_method_sets,
        near_repeat_incidents,
        street_share_subtotals,
        top_premises_by_period,
        weekday_hour_profile,
        area_monthly_trend,
        district_daily_spikes,
        repeat_address_episodes,
        report_delay_percentiles,
    )
}
