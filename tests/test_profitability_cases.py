"""Hand-built profitability extracts for weights, capital and row multiplicity."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import build_folder, data_dir
from ledgerline.plans import profitability as pf
from ledgerline.sources.tables import Sources

P = dt.date(2024, 10, 31)  # a 31-day month
M = Decimal


def margin(op, product=2101, nic=1, nuc=1, avg="36000.00", close="1.00", mrg="10.00",
           app="CREDITO", at=P):
    return {"dt_referencia": at, "c_produto": product, "c_nic": nic, "c_nuc": nuc,
            "num_operacao": op, "c_moeda": "EUR", "c_aplicacao": app,
            "vl_saldo_medio": M(avg), "vl_saldo_fim_periodo": M(close),
            "vl_margem": None if mrg is None else M(mrg)}


def rwa(op, product=2101, nic=1, key="K1a", rent="0.500000", oper="1.00", at=P, mes=202410):
    return {"dt_processamento": at, "c_mes": mes, "c_produto": product, "c_nic": nic,
            "num_operacao": op, "key_dgr": key, "vl_rw": M("0.400000"),
            "vl_rw_rent": None if rent is None else M(rent),
            "vl_oper": None if oper is None else M(oper), "vl_rwa": M("1.00"),
            "vl_imparidade": M("0.00")}


def catalog(product, side=1, at=P):
    return {"c_produto": product, "dt_referencia": at, "d_produto": f"P{product}",
            "c_subfammis": 10, "c_grande_rubrica_agr": side}


UNITS = [{"nuc": 1, "num_contribuinte": "1", "cod_gestor_nuc": "G", "cod_balcao_resp": "0001",
          "nome_nuc": "Unit 1"}]
PARAMS = [{"dt_processamento": P, "taxa_nvl_cap_proprio": M("0.100000")}]


def src_of(spark, scratch, **tables):
    tables.setdefault("client_units", UNITS)
    tables.setdefault("capital_params", PARAMS)
    return Sources(spark, build_folder(spark, scratch, data_dir("sf0.001"), **tables))


def test_capital_with_and_without_weight(spark, scratch):
    src = src_of(spark, scratch, margin_ops=[margin("1"), margin("2")], rwa_histo=[rwa("1")],
                 product_catalog=[catalog(2101)])
    got = {r.num_operacao: (r.vl_capital_afecto, r.vl_rw_rent, r.c_mes_rw)
           for r in pf.active_margin(src, P).collect()}
    assert got["1"][0] == pytest.approx(155.0) and got["1"][2] == 202410
    assert got["2"][0] == pytest.approx(310.0) and got["2"][1] == M("1.000000")
    assert got["2"][2] == 190001


def test_overdraft_catalog_codes_multiply_and_only_raw_code_gets_zero_capital(spark, scratch):
    src = src_of(spark, scratch, margin_ops=[margin("7", product=1804)],
                 product_catalog=[catalog(1804), catalog(80001804)])
    got = sorted((r.c_produto, r.vl_capital_afecto) for r in pf.active_margin(src, P).collect())
    assert got[0] == (1804, 0.0) and got[1][0] == 80001804 and got[1][1] > 0


def test_repeated_guarantee_rows_pair_largest_with_largest(spark, scratch):
    ops = [margin("9", product=6867, close="100.00", app="GARANTIAS"),
           margin("9", product=6867, close="50.00", app="GARANTIAS")]
    weights = [rwa("5001019", product=500101, oper="80.00", rent="0.300000"),
               rwa("5001019", product=500101, oper="20.00", rent="0.700000")]
    src = src_of(spark, scratch, margin_ops=ops, rwa_histo=weights,
                 product_catalog=[catalog(500101)])
    chaves = sorted((r.vl_saldo_fim_periodo, r.chave) for r in pf.operations_margins(src.margin_ops, P).collect())
    assert chaves == [(M("50.00"), 2), (M("100.00"), 1)]
    got = sorted(r.vl_rw_rent for r in pf.active_margin(src, P).collect())
    assert got == [M("0.300000"), M("0.700000")]


def test_f_key_in_first_place_blocks_the_current_weight(spark, scratch):
    weights = [rwa("1", oper="90.00", key="K9f", rent="0.900000"), rwa("1", oper="10.00")]
    src = src_of(spark, scratch, margin_ops=[margin("1")], rwa_histo=weights,
                 product_catalog=[catalog(2101)])
    assert [r.vl_rw_rent for r in pf.active_margin(src, P).collect()] == [M("1.000000")]


def test_code_fix_removes_every_occurrence(spark, scratch):
    src = src_of(spark, scratch, rwa_histo=[rwa("50010112500101", product=500101)])
    assert [r.num_operacao for r in pf.rwa_current(src.rwa_histo, P).collect()] == ["12"]


def test_two_prior_rows_double_the_margin(spark, scratch):
    prior_at = dt.date(2024, 8, 31)
    weights = [rwa("1", at=prior_at, rent="0.200000", mes=202408),
               rwa("1", at=prior_at, rent="0.400000", mes=202407)]
    src = src_of(spark, scratch, margin_ops=[margin("1")], rwa_histo=weights,
                 product_catalog=[catalog(2101)])
    rows = pf.active_margin(src, P).collect()
    assert sorted(r.vl_rw_rent for r in rows) == [M("0.200000"), M("0.400000")]
    assert sorted(r.source for r in pf.active_margin(src, P, with_source=True).collect()) == \
        ["prior", "prior"]


def test_null_volume_takes_the_first_occurrence(spark, scratch):
    src = src_of(spark, scratch, rwa_histo=[rwa("1", oper=None), rwa("1", oper="5.00")])
    got = sorted((r.vl_oper is None, r.chave) for r in pf.rwa_current(src.rwa_histo, P).collect())
    assert got == [(False, 2), (True, 1)]


@pytest.mark.parametrize("params", [[], PARAMS + PARAMS])
def test_parameter_check_fails_on_zero_or_two_rows(spark, scratch, params):
    src = src_of(spark, scratch, margin_ops=[margin("1")], product_catalog=[catalog(2101)],
                 capital_params=params)
    with pytest.raises(pf.ParameterCheckFailed):
        pf.profitability_batch(src, P)
    assert pf.dq_single_param(src.capital_params, P).first().ok is False


def test_unit_listed_twice_gives_four_times_the_margin(spark, scratch):
    units = UNITS + UNITS
    fees = [{"dt_processamento": P, "c_mes": 202410, "c_nuc": 1, "c_produto": 4101, "c_item": 1,
             "vl_comissao": M("3.00")}]
    items = [{"list_name": "fee_item", "code": 1, "label": "fee"}]
    src = src_of(spark, scratch, margin_ops=[margin("1")], client_units=units, fee_ops=fees,
                 code_lists=items, product_catalog=[catalog(2101), catalog(4101, side=3)])
    got = {r.cod_produto: (r.mrg_fin_act, r.mrg_comissao)
           for r in pf.profitability_batch(src, P).collect()}
    assert got == {2101: (M("40.00"), M("0.00")), 4101: (M("0.00"), M("12.00"))}


def test_mid_month_fees_stay_on_a_separate_month_end_row(spark, scratch):
    mid = dt.date(2024, 10, 16)
    fees = [{"dt_processamento": mid, "c_mes": 202410, "c_nuc": 1, "c_produto": 4101, "c_item": 1,
             "vl_comissao": M("3.00")}]
    items = [{"list_name": "fee_item", "code": 1, "label": "fee"}]
    params = [{"dt_processamento": mid, "taxa_nvl_cap_proprio": M("0.100000")}]
    src = src_of(spark, scratch, fee_ops=fees, code_lists=items, capital_params=params,
                 product_catalog=[catalog(4101, side=3)])
    assert [r.dt_referencia for r in pf.commissions(src, mid).collect()] == [P]


def test_backfill_skips_and_logs_failed_dates_and_ignores_order(spark, scratch):
    from ledgerline.session import fresh_dir
    d1, d2 = dt.date(2024, 9, 30), P
    units = UNITS
    params = [{"dt_processamento": d2, "taxa_nvl_cap_proprio": M("0.100000")}]
    src = src_of(spark, scratch, margin_ops=[margin("1", at=d1), margin("1", at=d2)],
                 product_catalog=[catalog(2101, at=d1), catalog(2101, at=d2)],
                 client_units=units, capital_params=params)
    root = fresh_dir(spark, "backfill_case")
    store, failed = pf.stored_profitability(spark, src, [d1, d2], root)
    assert failed == [d1]
    assert [r.dt_processamento for r in spark.read.parquet(f"{root}/_failed_runs").collect()] == [d1]
    again, _ = pf.stored_profitability(spark, src, [d2, d2, d1])
    key = lambda df: sorted((r.dt_processamento, r.nuc, r.cod_produto, r.mrg_fin_act) for r in df.collect())
    assert key(store) == key(again) == [(d2, 1, 2101, M("10.00"))]


@pytest.mark.parametrize("rows", [0, 2])
def test_run_fails_and_writes_nothing_without_a_single_parameter(spark, scratch, rows):
    params = [{"dt_processamento": P, "taxa_nvl_cap_proprio": M("0.100000")}] * rows
    src = src_of(spark, scratch, margin_ops=[margin("1")], product_catalog=[catalog(2101)],
                 client_units=UNITS, capital_params=params)
    root = f"{scratch}/store"
    with pytest.raises(pf.ParameterCheckFailed):
        pf.store_profitability(spark, src, root, P)
    assert not os.path.exists(root)
