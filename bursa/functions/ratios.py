"""Financial indicators of a cleaned filing.

Every ratio divides by the denominator plus a tiny ``eps`` so that an absent
(zero-filled) denominator yields a very large number rather than an error,
as the indicators have always been defined.  A divisor that is exactly zero
after adding ``eps`` yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-9

REV = "RevenueFromInsurancePremiums"
PBT = "ProfitLossBeforeIncomeTax"
OPS = "NetCashFlowsReceivedFromUsedInOperatingActivities"
INV = "NetCashFlowsReceivedFromUsedInInvestingActivities"
FIN = "NetCashFlowsReceivedFromUsedInFinancingActivities"
GA = "GeneralAndAdministrativeExpenses"
OOE = "OtherOperatingExpenses"
CI = "CommissionIncome"
CE = "CommissionExpenses"
CASH = "Cash"
ASSETS = "Assets"

PROFIT_LABEL = "Untung"
LOSS_LABEL = "Rugi"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _ratio(num: Column, den: Column, eps: float) -> Column:
    return F.try_divide(num, den + F.lit(eps))


def total_net_cash_flow(ops=OPS, inv=INV, fin=FIN) -> Column:
    return _c(ops) + _c(inv) + _c(fin)


def profit_margin(pbt=PBT, rev=REV, eps: float = EPS) -> Column:
    return _ratio(_c(pbt), _c(rev), eps)


def operating_cash_flow_ratio(ops=OPS, rev=REV, eps: float = EPS) -> Column:
    return _ratio(_c(ops), _c(rev), eps)


def financing_dependence_ratio(fin=FIN, total="TotalNetCashFlow", eps: float = EPS) -> Column:
    return _ratio(_c(fin), _c(total), eps)


def investing_to_operating_ratio(inv=INV, ops=OPS, eps: float = EPS) -> Column:
    return _ratio(_c(inv), _c(ops), eps)


def operating_expense_ratio(ga=GA, ooe=OOE, rev=REV, eps: float = EPS) -> Column:
    return _ratio(_c(ga) + _c(ooe), _c(rev), eps)


def net_commission(ci=CI, ce=CE) -> Column:
    return _c(ci) - _c(ce)


def cash_to_asset_ratio(cash=CASH, assets=ASSETS, eps: float = EPS) -> Column:
    return _ratio(_c(cash), _c(assets), eps)


def is_profitable(pbt=PBT) -> Column:
    """'Untung' when pre-tax profit is positive, else 'Rugi' (zero included)."""
    return F.when(_c(pbt) > 0, F.lit(PROFIT_LABEL)).otherwise(F.lit(LOSS_LABEL))


def indicator_columns(eps: float = EPS) -> dict[str, Column]:
    """The nine derived columns, in order.  ``FinancingDependenceRatio`` is
    written against the total itself so that one projection computes all."""
    total = total_net_cash_flow()
    return {
        "TotalNetCashFlow": total,
        "ProfitMargin": profit_margin(eps=eps),
        "OperatingCashFlowRatio": operating_cash_flow_ratio(eps=eps),
        "FinancingDependenceRatio": financing_dependence_ratio(total=total, eps=eps),
        "InvestingToOperatingRatio": investing_to_operating_ratio(eps=eps),
        "OperatingExpenseRatio": operating_expense_ratio(eps=eps),
        "NetCommission": net_commission(),
        "CashToAssetRatio": cash_to_asset_ratio(eps=eps),
        "IsProfitable": is_profitable(),
    }
