import csv
import glob

from pyspark.sql import functions as F

from stockpulse import schema
from stockpulse.operators import demand
from stockpulse.plans import policy as plans
from stockpulse.plans.cleaned import order_lines_clean
from stockpulse.sources import files


def test_policy_view_export_is_labelled_and_filtered(spark, sf0001, scratch_dir):
    policy = plans.inventory_policy(spark, sf0001)
    path = f"{scratch_dir}/view"
    view = plans.export_policy_view(policy, path, pattern="^t", sort_by="category_name")
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, encoding="utf-8", newline="") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            rows += list(reader)
    assert header == ["Category", "Avg Daily Demand", "σ Daily Demand", "Avg Lead Time (days)", "std_lead_time",
                      "Safety Stock", "Cycle Stock", "ROP"]
    names = [r[0] for r in rows]
    assert names == sorted(names) and names and all(n.lower().startswith("t") for n in names)
    assert len(rows) == view.count()


def test_missing_policy_file_gives_empty_policy(spark, scratch_dir):
    df = files.read_policy_file(spark, f"{scratch_dir}/absent.csv")
    assert df.count() == 0 and df.columns[0] == "category_name" and len(df.columns) == 8


def test_older_policy_file_without_deviation(spark, scratch_dir):
    path = f"{scratch_dir}/old.csv"
    # Made-up older publication without the lead-time deviation column.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("category_name,avg_daily_demand,std_daily_demand,avg_lead_time,safety_stock,cycle_stock,rop\n")
        fh.write("Lanterns,4.00,1.50,2.25,6.7,9.0,15.7\n")
    row = files.read_policy_file(spark, path).first()
    assert row.std_lead_time == 0.0 and row.rop == 15.7


def test_daily_demand_category_filter_reaches_the_scan(spark, sf0001):
    lines = order_lines_clean(spark, sf0001)
    one = demand.daily_demand(lines, categories=["Yoga Mats"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "Yoga Mats" in plan and "PushedFilters" in plan
    full = demand.daily_demand(lines).where(F.col("category_name") == "Yoga Mats")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, full.collect()))


def test_policy_view_export_query_reads_back_the_policy(spark, sf0001):
    got = plans.policy_view_export(spark, sf0001)
    assert got.columns[:2] == ["Category", "Avg Daily Demand"] and "std_lead_time" in got.columns
    policy = {r.category_name: r for r in plans.inventory_policy(spark, sf0001).collect()}
    rows = got.collect()
    assert len(rows) == len(policy)
    for r in rows:
        p = policy[r["Category"]]
        assert float(r["ROP"]) == p.rop and abs(float(r["Avg Daily Demand"]) - p.avg_daily_demand) < 1e-9


def test_any_category_name_survives_the_files(spark, scratch_dir):
    names = ["", " edge ", 'a "quoted", name', "two\nlines", "back\\slash", "\\", "caf\u00e9,"]
    numbers = ", ".join(f"{i + 1}.0D AS {c}" for i, c in enumerate(schema.POLICY_COLUMNS[1:]))
    policy = spark.createDataFrame([(n,) for n in names], "category_name string").selectExpr("*", numbers.split(", ")[0], *numbers.split(", ")[1:])
    files.write_policy_csv(policy, f"{scratch_dir}/policy")
    assert sorted(r.category_name for r in files.read_policy_csv(spark, f"{scratch_dir}/policy").collect()) == sorted(names)
    files.write_policy_view_csv(policy, f"{scratch_dir}/view")
    view = spark.read.options(**files.CSV_OPTIONS).csv(f"{scratch_dir}/view")
    assert sorted(r["Category"] for r in view.collect()) == sorted(names)
