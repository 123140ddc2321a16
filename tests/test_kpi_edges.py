"""Report edge cases on small made-up fact tables: thresholds, ties, rounding."""

from __future__ import annotations

from ordersight.operators import kpi


def fact(spark, rows):
    """Rows of (order_id, courier_id, restaurant_id, delivery_minutes, is_on_time, is_festival, times)."""
    data = [
        (o, c, r, 1, 1, 1, "Meal", "scooter", 0, fest, float(m), 2.5, on, 12, True, t1, t2, 12.9, 80.2)
        for (o, c, r, m, on, fest, t1, t2) in rows
    ]
    ddl = (
        "order_id string, courier_id string, restaurant_id bigint, date_id bigint, location_id bigint, "
        "condition_id bigint, order_type string, vehicle_type string, multi_deliveries int, is_festival string, "
        "delivery_minutes double, distance_km double, is_on_time int, order_hour int, is_peak_hour boolean, "
        "time_ordered string, time_picked string, delivery_lat double, delivery_lng double"
    )
    return spark.createDataFrame(data, ddl)


def test_courier_threshold_and_ties_at_the_cut(spark):
    rows = []
    # Twelve couriers with 20 orders; C0..C11 on-time counts fall, C9 and C10 tie.
    on_time = [20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 11, 5]
    for i, good in enumerate(on_time):
        for j in range(20):
            rows.append((f"o{i}-{j}", f"C{i}", 1, 30, int(j < good), "No", "12:00:00", "12:10:00"))
    for j in range(19):
        rows.append((f"x-{j}", "C99", 1, 30, 1, "No", "12:00:00", "12:10:00"))
    couriers = spark.createDataFrame(
        [(f"C{i}", 30, 4.5, 1) for i in list(range(12)) + [99]],
        "courier_id string, courier_age int, courier_rating double, vehicle_condition int",
    )
    result = kpi.kpi_courier_ranking(fact(spark, rows), couriers).collect()
    top = {r.courier_id for r in result if r.performance_group == "TOP"}
    bottom = {r.courier_id for r in result if r.performance_group == "BOTTOM"}
    assert "C99" not in top | bottom
    assert top == {f"C{i}" for i in range(11)}
    assert len(bottom) == 10 and "C11" in bottom and "C0" not in bottom
    ranks = {r.courier_id: (r.top_rank, r.bottom_rank) for r in kpi.courier_rank_all(fact(spark, rows), couriers).collect()}
    assert ranks["C9"] == ranks["C10"] == (10, 2)
    assert ranks["C11"] == (12, 1)


def test_restaurant_minimum_orders(spark):
    rows = [(f"a{j}", "C1", 1, 30, 1, "No", "12:00:00", "12:20:00") for j in range(29)]
    rows += [(f"b{j}", "C1", 2, 30, 1, "No", "23:55:00", "00:05:00") for j in range(30)]
    restaurants = spark.createDataFrame(
        [(1, "k1", 1.0, 2.0), (2, "k2", 3.0, 4.0)],
        "restaurant_id bigint, restaurant_key string, restaurant_lat double, restaurant_lng double",
    )
    result = kpi.kpi_restaurant_prep(fact(spark, rows), restaurants).collect()
    assert [(r.restaurant_id, r.total_orders, r.avg_prep_min) for r in result] == [(2, 30, -1430.0)]


def test_festival_difference_of_rounded_averages(spark):
    rows = [(f"n{j}", "C1", 1, 25, 1, "No", "12:00:00", "12:10:00") for j in range(24)]
    rows += [("n24", "C1", 1, 26, 1, "No", "12:00:00", "12:10:00")]
    rows += [(f"y{j}", "C1", 1, 45, 0, "Yes", "12:00:00", "12:10:00") for j in range(47)]
    rows += [(f"y{j}", "C1", 1, 46, 0, "Yes", "12:00:00", "12:10:00") for j in range(47, 50)]
    result = [(r.is_festival, r.avg_delivery_min, r.delivery_min_diff_vs_no_festival) for r in kpi.kpi_festival_impact(fact(spark, rows)).collect()]
    assert result == [("No", 25.0, None), ("Yes", 45.1, 20.1)]
