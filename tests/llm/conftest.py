import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

# Spark keeps the machine under load, so Hypothesis's timing check on example generation is unreliable.
settings.register_profile("busy", suppress_health_check=[HealthCheck.too_slow])
settings.load_profile("busy")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents, with extra columns whose names conflict with those the operators use."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(documents(spark, []))
