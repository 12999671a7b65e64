"""Registry of built-in queries by name, used by the CLI."""

import inspect

from statcube.plans import analysis, cube, dashboard, harvest, site, streams

QUERIES = {
    name: query
    for module in (harvest, cube, dashboard, analysis, site, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
