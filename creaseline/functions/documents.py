"""SQL expressions that flatten one nesting level of a match document into a single array.

Null arrays are removed first, since a single null makes ``flatten`` return null for the whole match.
"""


def all_overs(innings: str) -> str:
    """Return SQL for all overs in an array of innings."""
    return f"flatten(array_compact({innings}.overs))"


def all_balls(innings: str) -> str:
    """Return SQL for all deliveries in an array of innings."""
    return f"flatten(array_compact({all_overs(innings)}.deliveries))"


def all_wickets(deliveries: str) -> str:
    """Return SQL for all wicket entries in an array of deliveries."""
    return f"flatten(array_compact({deliveries}.wickets))"


def all_squad_names(info: str) -> str:
    """Return SQL for the squad entries of both teams, or null if the document has no squads."""
    return f"flatten(array_compact(map_values({info}.players)))"


def concat_arrays(*arrays: str) -> str:
    """Return SQL that concatenates the arrays, skipping null ones."""
    return f"flatten(array_compact(array({', '.join(arrays)})))"
