"""Credit reports against plain Python over small tables and the test data."""

import datetime as dt
import random
from collections import defaultdict

from builders import data_dir
from ledgerline.plans import credit_reports as rp
from ledgerline.plans import credit_risk as cr
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import Sources

D = dt.date
UNITS = [("n1", "r1", "a1", "b1"), ("n1", "r1", "a1", "b2"), ("n1", "r2", "a2", "b3"),
         ("n2", "r3", "a3", "b4")]


def test_shares_to_date_count_each_operation_once_per_unit(spark):
    rnd = random.Random(1)
    days = [D(2024, 1, 31), D(2024, 3, 31), D(2024, 4, 30), D(2024, 12, 31), D(2025, 1, 31)]
    rows = [(rnd.choice(days), *rnd.choice(UNITS), 2, rnd.choice([5, 70_000]) + rnd.randrange(30),
             rnd.choice([1, 2, 11, 16, None])) for _ in range(300)]
    detail = spark.createDataFrame(rows + rows[:20], "dt_processamento date, c_rede string, "
                                   "c_regiao string, c_area string, c_orgao_resp string, "
                                   "c_indicador int, num_operacao bigint, c_situacao int")
    got = {tuple(r)[:7]: (*tuple(r)[7:9], round(r.vl_indicador, 9)) for r in rp.irregular_share_to_date(
        rp.operation_bitmaps(detail, rp.operation_numbers(detail))).collect()}
    wanted = defaultdict(lambda: (set(), set()))
    for upto in {r[0] for r in rows}:
        for day, *unit, _, op, status in rows:
            same = {"year": day.year == upto.year,
                    "quarter": (day.year, (day.month - 1) // 3) == (upto.year, (upto.month - 1) // 3)}
            for span in (s for s in same if same[s] and day <= upto):
                for level in range(1, 5):
                    key = (upto, span, level, *unit[:level], *[None] * (4 - level))
                    wanted[key][0].add(op)
                    if status in (11, 16):
                        wanted[key][1].add(op)
    assert got == {k: (len(t), len(i), round(100 * len(i) / len(t), 9))
                   for k, (t, i) in wanted.items()}


def test_moves_between_month_ends(spark):
    ops = [(1, D(2024, 1, 31), 1, 10), (1, D(2024, 1, 31), 1, 10), (1, D(2024, 2, 29), 11, 20),
           (2, D(2024, 1, 31), None, None), (2, D(2024, 2, 14), 16, 9), (3, D(2024, 4, 30), 2, 7)]
    got = {tuple(r)[:3]: (r.operations, int(r.vl_devedor), r.share) for r in rp.credit_migration(
        spark.createDataFrame(ops, "num_operacao bigint, dt_processamento date, c_situacao int, "
                                   "vl_devedor int")).collect()}
    assert got == {(D(2024, 2, 29), "1", "11"): (1, 10, 100.0),
                   (D(2024, 2, 29), "unknown", "absent"): (1, 0, 100.0),
                   (D(2024, 3, 31), "11", "absent"): (1, 20, 100.0),
                   (D(2024, 4, 30), "absent", "2"): (1, 7, 100.0)}


def test_the_report_reads_in_presentation_order(spark):
    monthly = cr.borrower_profile_monthly(cr.stored_detail(
        spark, data_dir("sf0.001"), [D(2024, 9, 30), D(2024, 12, 31)])[1])
    path = fresh_dir(spark, "report_case")
    rp.write_report(rp.profile_report(monthly, cr.borrower_profile_quarterly(monthly)), path)
    rows = spark.read.parquet(path).collect()
    keys = [(r.part, r.c_periodo, r.dt_processamento or D(1, 1, 1), r.c_nivel,
             *[r[c] or "" for c in rp.UNIT]) for r in rows]
    assert keys == sorted(keys) and {r.part for r in rows} == {"monthly", "quarterly"}
    for part in ("monthly", "quarterly"):
        numbers = [r.position for r in rows if r.part == part]
        assert numbers == list(range(1, len(numbers) + 1))


def test_a_stored_run_with_the_flag_keeps_flag_and_date(spark):
    src, root = Sources(spark, data_dir("sf0.01")), fresh_dir(spark, "flag_case")
    cr.store_borrower_profile(spark, src, root, cr.DEFAULT_P, preapproval_flag=1)
    batch = cr.borrower_profile_batch(src, cr.DEFAULT_P)
    rows = cr.detail_table(spark, root, batch).read().collect()
    assert rows and {r.fl_pre_aprov_cred_imediato for r in rows} == {1}
    wanted = {(r.id, r.dt_pre_aprov_cred_imediato) for r in cr.preapproval_asof(
        cr.credit_ops_recent(src).select("id", "c_nic", "dt_abertura"), src.preapprovals).collect()}
    found = {(r.id, r.dt_pre_aprov_cred_imediato) for r in rows}
    assert found <= wanted and any(date for _, date in found)
