"""Border refinement on a small cell graph, to keep each territory connected to its home and balance loads."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

# Adjacent territories are not rebalanced if their loads differ by less than this fraction of the mean.
_BALANCE_TOLERANCE = 0.04


def adjust_borders(
    initial_assignment: np.ndarray,
    distances: np.ndarray,
    loads: np.ndarray,
    neighbours: Sequence[Sequence[int]],
    home_cells: Mapping[int, int],
) -> list[int]:
    """Refine an initial assignment and return each cell's owner. ``home_cells`` maps home cells to their owners."""
    assignment = [
        home_cells.get(cell, owner)
        for cell, owner in enumerate(initial_assignment.tolist())
    ]
    _reassign_fragments(assignment, loads, neighbours, home_cells)
    owner_loads = np.bincount(assignment, loads, len(distances))
    min_gap = _BALANCE_TOLERANCE * owner_loads.mean()
    moved = True
    # Every move reduces the sum of squared loads, so the loop terminates. Cells nearest their new owner move first.
    while moved:
        moves = {
            (cell, assignment[neighbour])
            for cell, adjacent_cells in enumerate(neighbours)
            for neighbour in adjacent_cells
        }
        moves = [
            (cell, new_owner)
            for cell, new_owner in moves
            if owner_loads[assignment[cell]] - owner_loads[new_owner] > min_gap
        ]
        moved = False
        for cell, new_owner in sorted(
            moves, key=lambda move: (distances[move[1], move[0]], move)
        ):
            old_owner = assignment[cell]
            if cell in home_cells or owner_loads[old_owner] - owner_loads[
                new_owner
            ] <= max(min_gap, 1.001 * loads[cell]):
                continue
            if any(
                assignment[neighbour] == new_owner for neighbour in neighbours[cell]
            ) and _can_remove_cell(cell, assignment, neighbours):
                assignment[cell], moved = new_owner, True
                owner_loads[[old_owner, new_owner]] += -loads[cell], loads[cell]
    return assignment


def _reassign_fragments(
    assignment: list[int],
    loads: np.ndarray,
    neighbours: Sequence[Sequence[int]],
    home_cells: Mapping[int, int],
) -> None:
    """Keep each owner's home component, or else its highest-load one, and flood fill the other components in place."""
    main_components, visited = {}, set()
    for cell, owner in enumerate(assignment):
        if cell not in visited:
            component = list(_iter_connected_cells(cell, assignment, neighbours))
            visited.update(component)
            has_home = any(
                member in home_cells and neighbours[member] for member in component
            )
            main_components[owner] = max(
                main_components.get(owner, ()),
                (has_home, loads[component].sum(), component),
            )
    queue = [cell for *_, component in main_components.values() for cell in component]
    assigned = set(queue)
    for cell in queue:
        for neighbour in set(neighbours[cell]) - assigned:
            assignment[neighbour] = assignment[cell]
            assigned.add(neighbour)
            queue.append(neighbour)


def _can_remove_cell(
    cell: int, assignment: Sequence[int], neighbours: Sequence[Sequence[int]]
) -> bool:
    """Return whether the cell's territory stays connected and non-empty without it."""
    unvisited = {
        neighbour
        for neighbour in neighbours[cell]
        if assignment[neighbour] == assignment[cell]
    }
    for member in (
        _iter_connected_cells(min(unvisited), assignment, neighbours, cell)
        if unvisited
        else ()
    ):
        unvisited.discard(member)
        if not unvisited:
            return True
    return False


def _iter_connected_cells(
    start: int,
    assignment: Sequence[int],
    neighbours: Sequence[Sequence[int]],
    *excluded: int
) -> Iterator[int]:
    """Yield the cells reachable from ``start`` within its territory, in breadth-first order."""
    queue, visited = [start], {start, *excluded}
    for cell in queue:
        yield cell
        unvisited = {
            neighbour
            for neighbour in neighbours[cell]
            if assignment[neighbour] == assignment[start]
        } - visited
        visited |= unvisited
        queue += unvisited
