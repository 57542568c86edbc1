"""Test data builders and independent reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.expected", "tests.support.tables")
