"""tidepool: access-log and event-stream analytics as composable Spark DataFrame operators.

Every operator is a plain function from DataFrame to DataFrame (usable with ``df.transform``),
written with built-in Spark SQL expressions so Catalyst can prune, push down and code-generate.
The same operators serve batch tables and Structured Streaming; order-dependent operators take an
explicit order column (``seq``) because a DataFrame has no arrival order of its own.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]

import sys as _sys

from tidepool.shipping import ship_by_value as _ship

_ship(_sys.modules[__name__])
