"""Workers of the test session find the package where the tests found it."""

from __future__ import annotations

import pytest

from orderlake.llm.workers import share_package


@pytest.fixture(autouse=True)
def package_on_workers(request):
    if "spark" in request.fixturenames:
        share_package(request.getfixturevalue("spark"))
