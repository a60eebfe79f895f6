from __future__ import annotations

import pytest

from ledgerline.llm.tables import ship_package


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    ship_package(spark)
