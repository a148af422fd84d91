from routemart.operators.fiscal import (
    clip_to_calendar,
    split_at_month_ends,
    explode_days,
    build_fiscal_calendar,
    fiscal_week,
    previous_month_end,
    previous_week_end,
    month_start_sql,
    compute_month_to_date,
)
from routemart.sources.catalog import DIM_DATE
from tests.messy import make_calendar_rows
from tests.support import to_multiset, data_dir, day, frame


def test_generated_calendar_matches_source_dim_date(spark):
    generated_df = build_fiscal_calendar(spark, 2020, 2021)
    source_df = DIM_DATE.read(spark, data_dir("sf0.001"))
    generated_rows = to_multiset(generated_df)
    assert generated_df.dtypes == source_df.dtypes
    assert generated_rows.total() == (53 + 52) * 7
    assert to_multiset(source_df) <= generated_rows


def test_previous_week_and_month_end_are_strictly_before_date():
    rows = make_calendar_rows()
    for today, *_ in rows[42:]:
        assert previous_month_end(today) == max(
            row[3] for row in rows if row[3] < today
        )
        assert previous_week_end(today) == max(row[5] for row in rows if row[5] < today)
    assert previous_month_end(day(-1)) == day(-43)


def test_clip_to_calendar_drops_out_of_range_dates(spark, calendar):
    bounds = [(-99, -43), (-99, -42), (90, 9000), (91, 92), (5, 4)]
    rows = [(day(start), day(end)) for start, end in bounds] + [(day(0), None)]
    clipped_df = clip_to_calendar(
        frame(spark, "__start_date date, __end_date date", rows), calendar
    )
    assert to_multiset(clipped_df) == to_multiset(
        [(day(-42), day(-42)), (day(90), day(90))]
    )


def test_month_to_date_counts_sale_from_settlement_week_or_last_week(spark, calendar):
    lines = [
        (
            f"{order_day}/{delay}",
            1,
            day(order_day),
            None if delay is None else day(order_day + delay),
        )
        for order_day in range(-50, 30)
        for delay in (None, -9, 0, 1, 6, 7, 15, 60)
    ]
    days = {row[0]: row for row in make_calendar_rows()}
    expected = [
        (key, d)
        for key, _, order_date, settlement_date in lines
        for d, _, _, month_end, _, week_end, _, is_last_week in days.values()
        if order_date in days and days[order_date][3] == month_end and order_date <= d
        if is_last_week or (settlement_date and settlement_date <= week_end)
    ]
    sales_df = frame(spark, "key string, units int, ordered date, settled date", lines)
    mtd_df = compute_month_to_date(
        sales_df, calendar, ["key"], ["units"], "ordered", settled_on="settled"
    )
    assert to_multiset(explode_days(mtd_df).select("key", "d_date")) == to_multiset(
        expected
    )


def test_month_to_date_ignores_nulls_and_resets_each_month(spark, calendar):
    lines = [
        (None, day(24)),
        (5, day(25)),
        (-2, day(27)),
        (None, day(27)),
        (7, day(54)),
    ]
    sales_df = frame(spark, "units int, ordered date", lines)
    daily_df = explode_days(
        compute_month_to_date(sales_df, calendar, [], ["units"], "ordered")
    )
    expected = {24: None, 25: 5, 26: 5, 27: 3, 54: 7, 55: 7}
    assert to_multiset(daily_df.select("d_date", "units")) == to_multiset(
        (day(n), t) for n, t in expected.items()
    )


def test_fiscal_periods_derived_from_dates_match_calendar(spark):
    calendar_df = build_fiscal_calendar(spark, 2019, 2021)
    for row in calendar_df.selectExpr(
        "*", f"{month_start_sql('d_date')} AS opens"
    ).collect():
        assert fiscal_week(row.d_date) == (row.year, row.month, row.week)
        assert (row.d_date - row.opens).days == 7 * (row.week - 1) + row.day_week - 1
    subset_df = calendar_df.filter("d_date BETWEEN '2019-01-30' AND '2021-02-03'")
    interval_df = subset_df.selectExpr(
        "min(d_date) AS __start_date", "max(d_date) AS __end_date"
    )
    assert to_multiset(explode_days(split_at_month_ends(interval_df))) == to_multiset(
        subset_df.select("year", "month", "d_date")
    )
