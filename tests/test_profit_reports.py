"""Reports that explain profitability, over small extracts and the test data."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as M

import pytest

import test_profitability_cases as cases
from builders import data_dir
from ledgerline.plans import profit_reports as pr
from ledgerline.plans import profitability as pf
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import Sources


def test_every_lost_amount_has_its_reason(spark, scratch):
    def fee(amount, item=1, product=4101, nuc=1):
        return {"dt_processamento": cases.P, "c_mes": 202410, "c_nuc": nuc, "c_produto": product,
                "c_item": item, "vl_comissao": None if amount is None else M(amount)}
    src = cases.src_of(
        spark, scratch, client_units=cases.UNITS * 2,
        margin_ops=[cases.margin("1"), cases.margin("2", nuc=0), cases.margin("3", nuc=None, mrg="5.00"),
                    cases.margin("4", product=7), cases.margin("5", nuc=8, mrg="3.00"),
                    cases.margin("6", nuc=9, product=7, mrg="2.00"), cases.margin("7", mrg=None)],
        fee_ops=[fee("4.00"), fee("1.00", item=99, nuc=7), fee("2.00", product=7), fee("0.50", nuc=None),
                 fee(None)],
        code_lists=[{"list_name": "fee_item", "code": 1, "label": "made up for the test"}],
        product_catalog=[cases.catalog(2101), cases.catalog(4101, side=3)])
    profit = pf.store_profitability(spark, src, fresh_dir(spark, "reconciled"), cases.P)
    got = {(r.source, r.item): r.amount for r in pr.reconciliation(src, profit, cases.P).collect()}
    # The unit is listed twice and joined twice, so its rows count four times.
    assert got == {
        ("margins", "delivered"): M("40.00"), ("margins", "no_client"): M("15.00"),
        ("margins", "unknown_product"): M("12.00"), ("margins", "unknown_unit"): M("3.00"),
        ("margins", "reported"): M("40.00"), ("margins", "repeated"): M("30.00"),
        ("fees", "delivered"): M("7.50"), ("fees", "unknown_item"): M("1.00"),
        ("fees", "unknown_product"): M("2.00"), ("fees", "unknown_unit"): M("0.50"),
        ("fees", "reported"): M("16.00"), ("fees", "repeated"): M("12.00")}


def test_drivers_explain_the_whole_change(spark):
    """Against plain Python over the extract's rows."""
    margins = Sources(spark, data_dir("sf0.001")).margin_ops
    months = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in margins.collect():
        if (r.dt_referencia + dt.timedelta(days=1)).day == 1:
            state = months[r.dt_referencia, r.c_produto][r.c_nuc]
            state[0] += r.vl_saldo_medio or 0
            state[1] += r.vl_margem or 0
    ends = sorted({at for at, _ in months})
    got = {(r.dt_referencia, r.c_produto): r for r in pr.margin_change_drivers(margins).collect()}
    wanted = 0
    for before, after in zip(ends, ends[1:]):
        for product in {p for at, p in months if at in (before, after)}:
            old, new = months.get((before, product), {}), months.get((after, product), {})
            row, wanted = got[after, product], wanted + 1
            assert row.gained == sum(new[c][1] for c in new.keys() - old.keys())
            assert row.lost == -sum(old[c][1] for c in old.keys() - new.keys())
            assert row.volume == pytest.approx(sum(
                float(old[c][1]) * float(new[c][0] - old[c][0]) / float(old[c][0])
                for c in old.keys() & new.keys() if old[c][0]), abs=0.01)
            parts = [row.margin_before, row.gained, row.lost, row.volume, row.rate]
            assert sum(map(float, parts)) == pytest.approx(float(row.margin_after), abs=0.01)
    assert len(got) == wanted > 0


def test_a_month_without_rows_loses_and_regains_every_client(spark):
    rows = [(dt.date(2024, 1, 31), 1, None, 0, 5), (dt.date(2024, 3, 31), 1, None, 2, 7),
            (dt.date(2024, 4, 15), 1, 3, 1, 1), (dt.date(2024, 4, 30), 1, None, 0, 9)]
    got = pr.margin_change_drivers(spark.createDataFrame(
        rows, "dt_referencia date, c_produto int, c_nuc bigint, vl_saldo_medio int, vl_margem int"))
    assert {r.dt_referencia.month: tuple(map(float, tuple(r)[2:])) for r in got.collect()} == {
        2: (5, 0, -5, 0, 0, 0), 3: (0, 7, 0, 0, 0, 7), 4: (7, 0, 0, -7, 9, 9)}
