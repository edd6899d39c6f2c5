"""Hand-built credit extracts for the indicator's rules."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import build_folder, data_dir
from ledgerline.plans import credit_risk as cr
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import Sources

P = dt.date(2024, 12, 31)
D = dt.date


def op(num, opened, product=1101, status=1, nuc=1, nic=11, at=P, last_inst=D(1900, 1, 1)):
    return {"dt_processamento": at, "num_operacao": num, "c_nuc": nuc, "c_nic": nic,
            "c_produto": product, "c_situacao": status, "dt_abertura": opened,
            "dt_ult_prest": last_inst, "vl_emprestimo": Decimal("100.00")}


def catalog(product, at=P, sub=10, side=1):
    return {"c_produto": product, "dt_referencia": at, "d_produto": f"Produto {product}",
            "c_subfammis": sub, "c_grande_rubrica_agr": side}


STATUS = [{"list_name": "status", "code": c, "label": f"s{c}"} for c in (1, 2, 11, 15, 16, 20)]
BRANCHES = [{"c_orgao_resp": b, "d_orgao_resp": f"Balcao {b}", "c_area": "A1", "d_area": "Area 1",
             "c_regiao": "R1", "d_regiao": "Regiao 1", "c_rede": "N1", "d_rede": "Rede 1"}
            for b in ("0001", "0002")]


def folder(spark, scratch, **tables):
    tables.setdefault("code_lists", STATUS)
    tables.setdefault("branches", BRANCHES)
    return Sources(spark, build_folder(spark, scratch, data_dir("sf0.001"), **tables))


def test_recent_window_and_exclusions(spark, scratch):
    ops = [op(1, P - dt.timedelta(days=180)), op(2, P - dt.timedelta(days=181)),
           op(3, P + dt.timedelta(days=1)), op(4, P, product=None), op(5, P, status=15),
           op(6, P, product=1402), op(7, P, status=None)]
    src = folder(spark, scratch, credit_ops_histo=ops,
                 unit_branch_histo=[{"c_nuc": 1, "dt_processamento": P, "c_orgao_resp": "0001"}],
                 product_catalog=[catalog(1101), catalog(1402)])
    got = sorted((r.num_operacao, r.id) for r in cr.credit_ops_recent(src, P).collect())
    assert got == [(1, 1), (3, 2)]


def test_ids_keep_gaps_after_exclusions(spark, scratch):
    ops = [op(1, P), op(2, P, product=1808), op(3, P)]
    src = folder(spark, scratch, credit_ops_histo=ops,
                 unit_branch_histo=[{"c_nuc": 1, "dt_processamento": P, "c_orgao_resp": "0001"}],
                 product_catalog=[catalog(1101), catalog(1808)])
    got = sorted((r.num_operacao, r.id) for r in cr.credit_ops_enriched(src, P).collect())
    assert got == [(1, 1), (3, 3)]


def test_installment_number_counts_rows_before_the_last_date(spark):
    rows = [(1, D(2024, 1, 31), D(2023, 1, 1), 1, D(2024, 1, 10)),
            (1, D(2024, 1, 31), D(2023, 1, 1), 11, D(2024, 1, 10)),
            (1, D(2024, 2, 29), D(2023, 1, 1), 1, D(2024, 2, 10)),
            (1, D(2024, 2, 14), D(2023, 1, 1), 1, D(2024, 2, 10)),  # intra-month reload
            (2, D(2024, 1, 31), D(2023, 1, 1), 1, D(2024, 1, 10)),
            (2, D(2024, 2, 29), D(2023, 1, 1), 1, D(2024, 2, 10)),
            (2, D(2024, 2, 29), D(2023, 1, 1), 11, D(2024, 2, 10)),
            (2, D(2024, 2, 29), D(2023, 1, 1), 11, D(2024, 2, 10)),  # exact copy
            (3, D(2024, 1, 31), D(2023, 1, 1), 1, D(1900, 1, 1))]
    hist = spark.createDataFrame(rows, "num_operacao bigint, dt_processamento date, "
                                       "dt_abertura date, c_situacao int, dt_ult_prest date")
    got = {r.num_operacao: (r.dt_first_installment, r.num_ult_prest)
           for r in cr.installment_numbers(hist).collect()}
    assert got == {1: (D(2024, 1, 10), 3), 2: (D(2024, 1, 10), 2), 3: (None, 0)}


def test_preapproval_asof_counts_the_opening_day(spark, scratch):
    opened = D(2024, 11, 10)
    ops = [op(1, opened, nic=11), op(2, opened, nic=22)]
    pre = [{"c_nic": 11, "dt_processamento": D(2024, 11, 9), "c_categoria": 32,
            "vl_risco_disponivel": Decimal("5.00")},
           {"c_nic": 11, "dt_processamento": opened, "c_categoria": 32,
            "vl_risco_disponivel": Decimal("5.00")},
           {"c_nic": 11, "dt_processamento": D(2024, 11, 11), "c_categoria": 32,
            "vl_risco_disponivel": Decimal("5.00")},
           {"c_nic": 22, "dt_processamento": D(2024, 11, 1), "c_categoria": 32,
            "vl_risco_disponivel": Decimal("0.00")},
           {"c_nic": 22, "dt_processamento": D(2024, 10, 1), "c_categoria": 1,
            "vl_risco_disponivel": Decimal("9.00")}]
    src = folder(spark, scratch, credit_ops_histo=ops, preapprovals=pre,
                 unit_branch_histo=[{"c_nuc": 1, "dt_processamento": P, "c_orgao_resp": "0001"}],
                 product_catalog=[catalog(1101)])
    recent = cr.credit_ops_recent(src, P)
    got = {r.num_operacao: r.dt_pre_aprov_cred_imediato
           for r in cr.preapproval_asof(recent, src.preapprovals).collect()}
    assert got == {1: opened, 2: None}
    assert all(r.dt_pre_aprov_cred_imediato is None for r in cr.credit_ops_enriched(src, P).collect())


def test_operation_in_two_branches_counts_twice_above(spark, scratch):
    ops = [op(1, P, nuc=1, status=11)]
    ubh = [{"c_nuc": 1, "dt_processamento": P, "c_orgao_resp": "0001"},
           {"c_nuc": 1, "dt_processamento": P, "c_orgao_resp": "0002"}]
    src = folder(spark, scratch, credit_ops_histo=ops, unit_branch_histo=ubh,
                 product_catalog=[catalog(1101)])
    monthly = cr.borrower_profile_monthly(cr.borrower_profile_batch(src, P)).collect()
    by_level = {}
    for r in monthly:
        by_level.setdefault(r.c_nivel, []).append((r.numoper_total, r.numoper_irreg, r.vl_indicador))
    assert sorted(by_level[4]) == [(1, 1, 100.0), (1, 1, 100.0)]
    assert by_level[3] == [(2, 2, 100.0)] and by_level[1] == [(2, 2, 100.0)]


def test_quarter_averages_percentages(spark):
    rows = [(20244, D(2024, 10, 31), 4, "N1", "R1", "A1", "0001", 2, 1, 50.0),
            (20244, D(2024, 11, 30), 4, "N1", "R1", "A1", "0001", 8, 0, 0.0)]
    monthly = spark.createDataFrame(rows, "c_periodo int, dt_processamento date, c_nivel int, "
                                          "c_rede string, c_regiao string, c_area string, "
                                          "c_orgao_resp string, numoper_total bigint, "
                                          "numoper_irreg bigint, vl_indicador double")
    from pyspark.sql import functions as F
    for c in ("d_rede", "d_regiao", "d_area", "d_orgao_resp"):
        monthly = monthly.withColumn(c, F.lit("x"))
    monthly = monthly.withColumn("c_indicador", F.lit(2))
    q = cr.borrower_profile_quarterly(monthly).collect()
    assert [(r.numoper_total, r.numoper_irreg, r.vl_indicador) for r in q] == [(10, 1, 25.0)]


def test_rerun_without_a_key_keeps_that_row(spark, scratch):
    ubh = [{"c_nuc": 1, "dt_processamento": P, "c_orgao_resp": "0001"}]
    src1 = folder(spark, scratch + "/a", credit_ops_histo=[op(1, P), op(2, P)],
                  unit_branch_histo=ubh, product_catalog=[catalog(1101)])
    src2 = folder(spark, scratch + "/b", credit_ops_histo=[op(1, P, status=11)],
                  unit_branch_histo=ubh, product_catalog=[catalog(1101)])
    root = fresh_dir(spark, "detail_case")
    cr.store_borrower_profile(spark, src1, root, P)
    cr.store_borrower_profile(spark, src2, root, P)
    batch = cr.borrower_profile_batch(src2, P)
    got = sorted((r.num_operacao, r.c_situacao)
                 for r in cr.detail_table(spark, root, batch).read().collect())
    assert got == [(1, 11), (2, 1)]


def test_approximate_counts_stay_within_tolerance(spark):
    src = Sources(spark, data_dir("sf0.01"))
    root = fresh_dir(spark, "approx_case")
    table = None
    for p in cr.MONTHLY_DATES:
        batch = cr.borrower_profile_batch(src, p)
        cr.store_borrower_profile(spark, src, root, p)
        table = cr.detail_table(spark, root, batch)
    detail = table.read()
    exact = {(r.dt_processamento, r.c_nivel, r.c_rede, r.c_regiao, r.c_area, r.c_orgao_resp):
             (r.numoper_total, r.numoper_irreg, r.vl_indicador)
             for r in cr.borrower_profile_monthly(detail).collect()}
    approx = {(r.dt_processamento, r.c_nivel, r.c_rede, r.c_regiao, r.c_area, r.c_orgao_resp):
              (r.numoper_total_est, r.numoper_irreg_est, r.vl_indicador_est)
              for r in cr.irregular_share_approx(detail).collect()}
    assert set(exact) == set(approx)
    for k, (t, i, v) in exact.items():
        te, ie, ve = approx[k]
        for e, a in ((t, te), (i, ie)):
            assert a == e if e < 100 else abs(a - e) <= 0.05 * e
        if v is not None:
            assert abs(ve - v) <= (0.5 if v < 10 else 0.05 * v)


def test_store_ignores_run_order_and_reruns_and_levels_share_totals(spark):
    src = Sources(spark, data_dir("sf0.001"))

    def quarterly(dates):
        root = fresh_dir(spark, "order_case")
        table = None
        for p in dates:
            batch = cr.borrower_profile_batch(src, p)
            cr.store_borrower_profile(spark, src, root, p)
            table = cr.detail_table(spark, root, batch)
        monthly = cr.borrower_profile_monthly(table.read())
        return monthly, cr.borrower_profile_quarterly(monthly)

    dates = list(cr.MONTHLY_DATES)
    m1, q1 = quarterly(dates)
    _, q2 = quarterly(dates[::-1] + dates[:1])
    rows = lambda df: sorted(tuple("" if v is None else v for v in r) for r in df.collect())
    assert rows(q1) == rows(q2)
    totals = {}
    for r in m1.collect():
        totals.setdefault(r.dt_processamento, {}).setdefault(r.c_nivel, 0)
        totals[r.dt_processamento][r.c_nivel] += r.numoper_total
    for per_level in totals.values():
        assert len(set(per_level.values())) == 1 and len(per_level) == 4


def test_report_order_puts_levels_and_codes_in_sequence(spark):
    rows = [(20244, D(2024, 12, 31), 4, "N1", "R1", "A1", "0002"),
            (20244, D(2024, 12, 31), 1, "N1", None, None, None),
            (20244, D(2024, 11, 30), 4, "N1", "R1", "A1", "0001"),
            (20244, D(2024, 12, 31), 4, "N1", "R1", "A1", "0001")]
    df = spark.createDataFrame(rows, "c_periodo int, dt_processamento date, c_nivel int, "
                                     "c_rede string, c_regiao string, c_area string, "
                                     "c_orgao_resp string")
    got = [(r.dt_processamento.month, r.c_nivel, r.c_orgao_resp)
           for r in cr.order_report(df).collect()]
    assert got == [(11, 4, "0001"), (12, 1, None), (12, 4, "0001"), (12, 4, "0002")]
