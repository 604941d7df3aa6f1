import datetime as dt
from ludoframe.operators.components import connected_components
from ludoframe.plans.analysis import calendar_coverage


def test_long_chain_and_star_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1200)]
    edges = spark.createDataFrame(chain + star + [(5000, 5000), (None, 7)], "x long, y long")
    got = {r.node: r.component for r in connected_components(edges, "x", "y").collect()}
    assert got == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1200)}}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_calendar_has_every_day_with_its_parts(spark, sf0001):
    rows = calendar_coverage(spark, sf0001).orderBy("date").collect()
    assert len(rows) == 731 and sum(r["items"] for r in rows) > 0
    for i, r in enumerate(rows):
        d = dt.date(2024, 1, 1) + dt.timedelta(i)
        expected = (d, d.year, d.month, d.day, d.isoweekday() % 7 + 1, d.timetuple().tm_yday, int(d.strftime("%W")), (d.month + 2) // 3, i + 1)
        assert tuple(r)[:9] == expected
