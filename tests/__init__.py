"""Tests for the library. All weather data is synthetic."""

import pytest

pytest.register_assert_rewrite("tests.builders")
