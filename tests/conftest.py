"""Makes the shared fixtures known to the tests of this folder."""

from tests.fixtures import *  # the fixtures are found by name
