"""Column expressions for IAM policies, stored as arrays of ``(role, members)`` bindings.

A grant is a ``(role, member)`` pair with neither value null. Null arrays are treated as empty,
and the order and duplication of bindings or members do not affect results. Each function takes
the name of the bindings column.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr

# Special members that represent public access.
PUBLIC_MEMBERS = ("allUsers", "allAuthenticatedUsers")


def extract_members(bindings_col: str = "bindings") -> Column:
    """Return the sorted, distinct members that have any role."""
    members_sql = f"flatten({_valid_bindings_sql(bindings_col)}.members)"
    return expr(f"sort_array(array_except({members_sql}, array(string(NULL))))")


def format_policy(bindings_col: str = "bindings") -> Column:
    """Format the policy in canonical form: sorted ``role=member`` grants joined by ``;``."""
    # A null member produces a null grant, which array_join skips.
    grants_sql = f"""flatten(transform(
        {_valid_bindings_sql(bindings_col)},
        binding -> transform(binding.members, member -> concat(binding.role, '=', member))
    ))"""
    return expr(f"array_join(sort_array(array_distinct({grants_sql})), ';')")


def coalesce_bindings(bindings_col: str = "bindings") -> Column:
    """Return the bindings, or an empty array if the policy is null."""
    return coalesce(bindings_col, array())


def _valid_bindings_sql(bindings_col: str) -> str:
    predicate = "binding -> binding.role IS NOT NULL AND binding.members IS NOT NULL"
    return f"filter(coalesce({bindings_col}, array()), {predicate})"
