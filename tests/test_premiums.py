import pytest

from floodlens.plans import premiums as pr
from floodlens.plans import rate_study as rs
from floodlens.sources import read_policies
from tests.compare import assert_same, duck

CASES = [
    (pr.national_premium_report, pr.NATIONAL_PREMIUM_REPORT_SQL),
    (pr.renewal_panel, pr.RENEWAL_PANEL_SQL),
    (pr.rating_method_switch, pr.RATING_METHOD_SWITCH_SQL),
    (rs.tract_coverage_by_year, rs.TRACT_COVERAGE_BY_YEAR_SQL),
    (rs.tract_rate_blanking_choices, rs.TRACT_RATE_BLANKING_CHOICES_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, report, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(report(read_policies(spark, f"{data_dir}/policies.parquet")), duck(data_dir), sql)
