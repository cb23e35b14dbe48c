import datetime as dt

from voltlens.plans import study

from .builders import ev_row, grid_row, rate_row, write_tables


def test_panel_needs_key_in_all_three_inputs(spark, scratch_dir):
    grid = [
        grid_row(region="NW", date="01/02/2019"),
        grid_row(region="CAL", date="01/02/2019"),
        grid_row(region=None, date="01/02/2019"),
        grid_row(region="NW", date="01/02/2020"),
    ]
    rates_rows = [rate_row(state="WA", year=2019), rate_row(state="CA", year=2019), rate_row(state="WA", year=2020)]
    ev_rows = [ev_row(state="WA", tyear=2019), ev_row(state="CA", tyear=2019)]
    folder = write_tables(spark, scratch_dir, grid=grid, rates=rates_rows, ev=ev_rows)
    keys = {(r.region, r.year) for r in study.build_panel(spark, folder).collect()}
    assert keys == {("NW", 2019), ("CAL", 2019)}
    coverage = {(r.region, r.year): r for r in study.panel_key_coverage(spark, folder).collect()}
    assert coverage[("NW", 2020)].in_panel is False
    assert coverage[("NW", 2020)].in_consumption and coverage[("NW", 2020)].in_rates
    assert {k for k, r in coverage.items() if r.in_panel} == keys


def test_unmapped_state_report_counts_exact_texts(spark, scratch_dir):
    rates_rows = [rate_row(state="VT"), rate_row(state="wa"), rate_row(state="wa"), rate_row(state="WA"), rate_row(state=None)]
    ev_rows = [ev_row(state=" WA"), ev_row(state="WA")]
    folder = write_tables(spark, scratch_dir, rates=rates_rows, ev=ev_rows)
    got = {(r.table_name, r.state): r.rows for r in study.unmapped_state_report(spark, folder).collect()}
    assert got == {
        ("utility_rates", "VT"): 1,
        ("utility_rates", "wa"): 2,
        ("utility_rates", None): 1,
        ("ev_registrations", " WA"): 1,
    }


def test_schema_profile_and_shape(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, grid=[grid_row(), grid_row(ba=None)], rates=[rate_row()], ev=[ev_row()])
    shape = {r.table_name: (r.row_count, r.column_count) for r in study.table_shape(spark, folder).collect()}
    assert shape["grid_hourly"] == (2, 10) and shape["ev_registrations"] == (1, 19)
    prof = {(r.table_name, r.column_name): r for r in study.schema_profile(spark, folder).collect()}
    ba = prof[("grid_hourly", "balancing_authority")]
    assert (ba.position, ba.data_type, ba.populated) == (1, "string", 1)
    assert prof[("grid_hourly", "published_at")].data_type == "timestamp_ntz"


def test_top_k_plans_without_a_global_sort(spark, data_root):
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        study.top_price_region_years(spark, f"{data_root}/sf0.001").explain()
    plan = buffer.getvalue()
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_yearly_means_do_not_depend_on_input_partitioning(spark, data_root):
    from voltlens.operators.cleaning import clean_consumption
    from voltlens.plans import consumption
    from voltlens.sources.tables import read_table

    from .oracle import canonical_rows

    raw = read_table(spark, f"{data_root}/sf0.001", "grid_hourly")
    one = consumption.regional_imputed_means(clean_consumption(raw.coalesce(1)), "year")
    many = consumption.regional_imputed_means(clean_consumption(raw.repartition(7)), "year")
    assert canonical_rows(one.toPandas()) == canonical_rows(many.toPandas())
