"""Tests for loading the SQL definitions that job results must match exactly."""

import pytest
from touchmark.definitions import load_sql_definition


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_job"):
        load_sql_definition("no_such_job")
