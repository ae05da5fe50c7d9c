"""Registry of plans by name, used by the CLI."""

import inspect

from tillflow.plans import (
    analytics,
    events,
    gold,
    maintenance,
    models,
    monitoring,
    orders,
    payments,
)

PLANS = {
    name: function
    for module in (
        events,
        gold,
        payments,
        orders,
        maintenance,
        monitoring,
        analytics,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
