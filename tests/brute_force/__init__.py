"""Row-by-row reference implementations of each job in plain Python, sharing no code with the library."""

import inspect

from tests.brute_force import bottles, catalogue, grapes, pages, ratings

# A reference implementation has the same name as its job and takes ``tables`` as its only parameter.
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (bottles, catalogue, grapes, pages, ratings)
    for name, function in vars(module).items()
    if inspect.isfunction(inspect.unwrap(function))
    and list(inspect.signature(function).parameters) == ["tables"]
}
