"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. ``README.md`` in this folder describes the operators.
"""

import sys

from blotter.plans.shipping import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
