"""The reward rules on hand-made referrals, one changed detail per case.

Every case starts from a referral that meets all ten parts of the rewarded-valid
pattern and changes one thing.  All ids, names and phones are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rowaudit.plans.referrals import details_from_tables, judge, report
from rowaudit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 5, 10, 10, 0, 0)
MS = dt.timedelta(milliseconds=1)


def base_case():
    return {
        "referral": dict(
            referral_at=T0, referee_id="lead", referee_name="jane o'NEIL", referee_phone="p-ref",
            referral_reward_id="1", referral_source="User Sign Up", referrer_id="user",
            transaction_id="txn", updated_at=T0 + dt.timedelta(days=1), user_referral_status_id=2,
        ),
        "member": dict(name="rina", phone_number="p-own", homeclub="CLUB A", timezone_homeclub="Asia/Jakarta",
                       membership_expired_date=dt.date(2025, 1, 1), is_deleted="false"),
        "payments": [dict(transaction_status="PAID", transaction_at=T0 + dt.timedelta(hours=2),
                          transaction_location="CLUB A", timezone_transaction="Asia/Jakarta", transaction_type="NEW")],
        "log": [dict(created_at=T0 + dt.timedelta(days=2), is_reward_granted="TRUE")],
    }


def case(**changes):
    c = base_case()
    for path, value in changes.items():
        part, field = path.split("__")
        if part == "payments" and field == "all":
            c["payments"] = value
        elif part in ("payments", "log"):
            for row in c[part]:
                row[field] = value
        else:
            c[part][field] = value
    return c


CASES = {
    "valid": (case(), "V1"),
    "not_paid": (case(payments__transaction_status="PENDING"), "FALLBACK"),
    "rejoin": (case(payments__transaction_type="REJOIN"), "FALLBACK"),
    "next_month": (case(payments__transaction_at=dt.datetime(2024, 6, 1, 1, 0)), "FALLBACK"),
    "year_later": (case(payments__transaction_at=dt.datetime(2025, 5, 10, 12, 0),
                        member__membership_expired_date=dt.date(2030, 1, 1)), "FALLBACK"),
    "expired_day_before": (case(member__membership_expired_date=dt.date(2024, 5, 9)), "FALLBACK"),
    "expires_that_day": (case(member__membership_expired_date=dt.date(2024, 5, 10)), "V1"),
    "deleted": (case(member__is_deleted="yes"), "FALLBACK"),
    "never_granted": (case(log__is_reward_granted="FALSE"), "FALLBACK"),
    "granted_lowercase": (case(log__is_reward_granted="true"), "V1"),
    "granted_as_1": (case(log__is_reward_granted="1"), "FALLBACK"),
    "no_referrer": (case(referral__referrer_id=None), "FALLBACK"),
    "dangling_txn": (case(referral__transaction_id="txn-missing"), "FALLBACK"),
    "utc_month_decides": (case(referral__referral_at=dt.datetime(2024, 5, 31, 16, 0),
                               payments__transaction_at=dt.datetime(2024, 5, 31, 18, 0)), "V1"),
    "equal_time": (case(payments__transaction_at=T0), "FALLBACK"),
    "one_ms_after": (case(payments__transaction_at=T0 + MS), "V1"),
    "one_ms_before": (case(payments__transaction_at=T0 - MS), "I5"),
    "pending_unrewarded_txn_before": (case(referral__user_referral_status_id=1, referral__referral_reward_id=None,
                                           payments__transaction_at=T0 - dt.timedelta(hours=1)), "V2"),
    "pending_rewarded_no_txn": (case(referral__user_referral_status_id=1, referral__transaction_id=None), "I2"),
    "pending_rewarded_txn_before": (case(referral__user_referral_status_id=1,
                                         payments__transaction_at=T0 - dt.timedelta(hours=1)), "I5"),
    "failed_rewarded": (case(referral__user_referral_status_id=3), "I1"),
    "successful_unrewarded": (case(referral__referral_reward_id="8"), "I4"),
    "unknown_status_paid_after": (case(referral__user_referral_status_id=9, referral__referral_reward_id=None), "I3"),
    "reward_id_with_decimals": (case(referral__referral_reward_id="1.0"), "V1"),
    "reward_id_not_a_number": (case(referral__referral_reward_id="1x"), "I4"),
}

REASONS = {
    "I5": "Transaction occurred before the referral was created",
    "I2": "Reward value assigned but referral has no transaction ID",
    "I1": "Reward value assigned but referral status is not Berhasil",
    "I4": "Referral status is Berhasil but reward value is null/zero",
    "I3": "No reward assigned but a paid transaction exists after referral",
    "FALLBACK": "Does not satisfy any known valid pattern",
}


def build_tables(spark, cases):
    refs, members, payments, logs = [], [], [], []
    log_id = 0
    for i, (name, (c, _)) in enumerate(sorted(cases.items())):
        r = dict(c["referral"])
        user, txn = f"user-{name}", f"txn-{name}"
        r["referral_id"] = f"ref-{name}"
        if r["referrer_id"] is not None:
            r["referrer_id"] = user
        if r["transaction_id"] == "txn":
            r["transaction_id"] = txn
        refs.append(r)
        members.append(dict(id=i, user_id=user, **c["member"]))
        for p in c["payments"]:
            payments.append(dict(transaction_id=txn, **p))
        for entry in c["log"]:
            log_id += 1
            logs.append(dict(id=log_id, user_referral_id=r["referral_id"], source_transaction_id=txn, **entry))

    def df(name, rows):
        cols = [f.name for f in SCHEMAS[name].fields]
        return spark.createDataFrame([tuple(row.get(c) for c in cols) for row in rows], SCHEMAS[name])

    return {
        "user_referrals": df("user_referrals", refs),
        "user_logs": df("user_logs", members),
        "lead_log": df("lead_log", []),
        "paid_transactions": df("paid_transactions", payments),
        "user_referral_logs": df("user_referral_logs", logs),
        "user_referral_statuses": df(
            "user_referral_statuses",
            [dict(id=1, description="Menunggu", created_at=T0), dict(id=2, description="Berhasil", created_at=T0),
             dict(id=3, description="Tidak Berhasil", created_at=T0)],
        ),
        "referral_rewards": df(
            "referral_rewards",
            [dict(id=1, reward_value="10 days", created_at=T0, reward_type=1),
             dict(id=8, reward_value="0 days", created_at=T0, reward_type=1)],
        ),
    }


@pytest.fixture(scope="module")
def judged(spark):
    return {r.referral_id: r for r in judge(details_from_tables(build_tables(spark, CASES))).collect()}


@pytest.mark.parametrize("name", sorted(CASES))
def test_outcome(judged, name):
    row = judged[f"ref-{name}"]
    want = CASES[name][1]
    assert row.outcome == want
    assert row.is_business_logic_valid == (want in ("V1", "V2"))
    assert row.fraud_reason == REASONS.get(want)


def test_defaults_for_unknown_referrer(judged):
    row = judged["ref-no_referrer"]
    assert (row.referrer_name, row.referrer_homeclub, row.referrer_phone_number) == ("Unknown", "Unknown", "Unknown")
    # Jakarta is UTC+7 all year.
    assert row.referral_at_local == T0 + dt.timedelta(hours=7)
    assert row.referee_name == "Jane O'neil"


def test_dangling_transaction_shows_no_transaction(judged):
    row = judged["ref-dangling_txn"]
    assert row.transaction_status == "No Transaction" and row.transaction_id == "txn-missing"


def test_repeated_payment_doubles_report_rows(spark):
    c = case(payments__all=base_case()["payments"] * 2)
    rep = report(judge(details_from_tables(build_tables(spark, {"dup": (c, "V1")})))).collect()
    assert sorted(r.referral_details_id for r in rep) == [1, 2]
