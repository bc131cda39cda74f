"""The dimension-chain enrichment plan equals the step-by-step joins, also
for histories read as of an earlier load."""

import datetime as dt

from cardguard.plans.enrich import enrich
from cardguard.plans.warehouse import Warehouse
from cardguard.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from cardguard.sources.tables import BankTables
from oracle import normalized


def test_profile_plan_equals_chain(spark, odd):
    wh = Warehouse(BankTables(spark, odd))
    hist = [wh.history(s) for s in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)]
    for state in (None, dt.date(2024, 2, 27), dt.date(2024, 3, 4)):
        a = enrich(wh.facts, *hist, state_date=state, keep_flags=True, plan="chain")
        b = enrich(wh.facts, *hist, state_date=state, keep_flags=True, plan="profile")
        assert normalized(map(tuple, a.collect())) == normalized(map(tuple, b.select(*a.columns).collect()))
