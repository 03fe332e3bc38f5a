"""Changes in spend, carriers' rates and spellings of names, worked out by hand."""

from decimal import Decimal as D

from fact_rows import fact, fact_table
from freightline.operators import spend
from freightline.plans import jobs
from freightline.plans.refresh import full_refresh
from freightline.plans.report_pack import write_reports
from freightline.plans.pipeline import Pipeline
from freightline.plans.warehouse import Warehouse


def test_cost_change_bridge(spark):
    rows = [fact("road_uk", "2025-12", "A-B", "X", 10, 100), fact("road_uk", "2025-12", "C-D", "X", 10, 300),
            fact("road_uk", "2026-01", "A-B", "X", 20, 240), fact("road_uk", "2026-01", "E-F", "X", 5, 50),
            fact("road_uk", "2026-01", "A-B", "X", 0, 30), fact("road_uk", "2026-01", "A-B", "X", None, None),
            fact("road_uk", "2026-01", "A-B", "X", 5, 999, scope=False), fact("road_uk", "2026-03", "A-B", "X", 1, 1),
            fact("rail", "2025-12", "A-B", "X", None, 5), fact("rail", "2026-01", "A-B", "X", 10, 10)]
    found = {r.feed: tuple(r)[1:] for r in spend.cost_change_bridge(fact_table(spark, rows)).collect()}
    assert found == {"road_uk": ("2026-01", D(-80), 100.0, 40.0, -250.0, D(30)), "rail": ("2026-01", D(5), None, None, None, D(-5))}


def test_carrier_rate_gap(spark):
    rows = [fact("road_uk", "2025-04", "A-B", "X", 10, 100), fact("road_uk", "2025-05", "A-B", "X", 10, 140), fact("road_uk", "2025-04", "A-B", "Y", 20, 200),
            fact("road_uk", "2025-04", "A-B", None, 20, 9), fact("road_uk", "2025-04", "A-B", "Z", 0, 9), fact("road_uk", "2025-04", "C-D", "X", 1, 9),
            fact("road_uk", "2025-04", "A-B", "X", 1, 3, equipment_type=None), fact("road_uk", "2025-04", "A-B", "x", 2, 2, equipment_type=None)]
    found = {(r.equipment_type, r.carrier): tuple(r)[4:] for r in spend.carrier_rate_gap(fact_table(spark, rows)).collect()}
    assert found == {("FLAT", "X"): (2, 20, 240, 12.0, 10.0, 40.0), ("FLAT", "Y"): (1, 20, 200, 10.0, 12.0, -40.0),
                     (None, "X"): (1, 1, 3, 3.0, 1.0, 2.0), (None, "x"): (1, 2, 2, 1.0, 3.0, -4.0)}


def test_name_variants(spark):
    rows = [fact("rail", "2025-04", "Bath-Bath", "Lund & Co", 1, 5, customer="-"), fact("road_uk", "2025-04", "bath-York", "LUND CO.", 1, None, customer=" "),
            fact("road_uk", "2025-04", "York-Yörk", "Lund & Co", 1, 7, scope=False), fact("road_uk", "2025-04", "Hull-Hull", "Lund & Co 2", 1, 7)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in spend.name_variants(fact_table(spark, rows)).collect()}
    assert found == {("carrier", "Lund & Co"): ("Lund & Co", 2, 12), ("carrier", "LUND CO."): ("Lund & Co", 1, None),
                     ("town", "Bath"): ("Bath", 1, 5), ("town", "bath"): ("Bath", 1, None)}


def test_report_pack_shows_one_refresh(spark, corrected_files, scratch):
    pipeline = Pipeline.from_folder(spark, corrected_files)
    published, target = Warehouse(spark, f"{scratch}/tables"), Warehouse(spark, f"{scratch}/reports")
    full_refresh(pipeline, published)
    counts = write_reports(pipeline, published, target)
    assert len(counts) == 28 and counts["feed_listing"] == 3 and counts["reconciled_total"] == 1 and counts["rail_cancellation_routes"] == 0
    for report in ("finance_cost_per_load", "top_anomalies", "uk_scope_share", "assumption_usage"):
        expected = getattr(jobs, f"{report}_job")(spark, corrected_files).collect()
        assert sorted(map(str, target.read(report).collect())) == sorted(map(str, expected)) and len(expected) == counts[report]
