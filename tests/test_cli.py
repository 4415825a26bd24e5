"""End-to-end CLI tests for the month-end close, using synthetic files."""

import json
import uuid

import pytest

from saldo.cli import main
from saldo.sources.csv_files import scan_csv

FILES = {
    "md_account_d": "data_actual_date;account_rk;account_number;char_type;currency_code\n"
    "2017-01-01;1;30102840000000000001;А;840",
    "ft_balance_f": "on_date;account_rk;currency_rk;balance_out\n2017-12-31;1;11;10",
    "ft_posting_f": "oper_date;credit_account_rk;debet_account_rk;debet_amount;currency_rk\n"
    "2018-01-09;1;2;5;11\n2018-02-09;1;2;7;11",
    "md_exchange_rate_d": "data_actual_date,data_actual_end_date,currency_rk,reduced_cource,"
    "code_iso_num\n2017-12-31,,11,50,840\n2018-01-09,,11,60,840",
}


@pytest.fixture
def saldo(spark, tmp_path):
    prefix = f"t{uuid.uuid4().hex}_"
    return lambda *args: main(
        ["--warehouse", f"{tmp_path}/warehouse", "--prefix", prefix, *args]
    )


def test_reports_closing_balances_for_two_consecutive_months(spark, saldo, tmp_path):
    file_args = []
    for table, text in FILES.items():
        (tmp_path / f"{table}.csv").write_bytes(text.encode("windows-1251"))
        file_args += ["--file", f"{table}={tmp_path}/{table}.csv"]
    assert saldo("month-close", "2018-02-01", f"{tmp_path}/export", *file_args) == 0
    assert saldo("backfill", "2018-01-01", "2018-02-28", "--resume") == 0
    assert saldo("report", "2018-03-01") == 0

    statement = "SELECT to_date, balance_out_val FROM dm_f101_round_f WHERE ledger_account = :code"
    assert (
        saldo("sql", statement, "--bind", "code", "30102", "--csv", f"{tmp_path}/out")
        == 0
    )
    actual = sorted(scan_csv(spark, f"{tmp_path}/out").collect())
    assert actual == [("2018-01-31", "800.0"), ("2018-02-28", "807.0")]


def test_pipeline_steps_run_as_individual_commands(spark, saldo, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/ft_posting_f.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    for command in (
        f"create-tables --copy-from {odd_dir}",
        f"merge-accounts {odd_dir}",
        "open-balances 2017-12-31",
        "fill-turnover 2018-01-01 --method double-entry",
        "fill-balances 2018-01-01",
        "restate 2018-01-01 --since 2018-01-05",
        f"export-report {tmp_path}/export",
        f"import-report {tmp_path}/export",
        f"stream arrivals {tmp_path}/inbox",
    ):
        assert saldo(*command.split()) == 0
    statement = "SELECT sum(postings) = (SELECT count(*) FROM ft_posting_f) AS whole"
    assert (
        saldo(
            "sql", f"{statement} FROM live_posting_arrivals", "--csv", f"{tmp_path}/out"
        )
        == 0
    )
    assert scan_csv(spark, f"{tmp_path}/out").collect() == [("true",)]


def test_failed_stage_returns_nonzero_exit_code(saldo, caplog):
    assert saldo("report", "2018-02-01") == 1
    assert "stage 'Form 101' failed" in caplog.text


def test_builtin_query_runs_without_warehouse(spark, odd_dir, capsys):
    assert main(["query", "report_periods", odd_dir]) == 0
    assert "prev_date" in capsys.readouterr().out


def test_load_files_detects_charsets(spark, saldo, tmp_path):
    csv_by_table = {
        "md_account_d": FILES["md_account_d"],
        "md_ledger_account_s": 'ledger_account;ledger_name\n20202;"Касса кредитных\nорганизаций"',
    }
    charsets = ("windows-1251", "koi8-r", "ibm866", "utf-8", "utf-16")
    file_args = []
    for table, text in csv_by_table.items():
        for charset in charsets:
            (tmp_path / f"{table}-{charset}.csv").write_bytes(text.encode(charset))
        file_args += ["--file", f"{table}={tmp_path}/{table}-*.csv"]
    assert saldo("load-files", "--guess-charsets", *file_args) == 0

    statement = "SELECT char_type FROM md_account_d UNION ALL SELECT ledger_name FROM md_ledger_account_s"
    assert saldo("sql", statement, "--csv", f"{tmp_path}/out") == 0
    actual = sorted(text for (text,) in scan_csv(spark, f"{tmp_path}/out").collect())
    assert actual == ["А"] * 5 + ["Касса кредитных\nорганизаций"] * 5
