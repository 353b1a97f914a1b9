"""Reference model for jobs that traverse foreign key relationships."""

from collections import Counter, defaultdict
from itertools import count

from tests.model.pushes import apply_lines
from tests.model.world import by_key, get_values


def _find_orphans(tables, fk):
    parent_keys = {get_values(row, fk.parent_keys) for row in tables[fk.parent]}
    return [
        row
        for row in tables[fk.child]
        if None not in (key := get_values(row, fk.child_keys))
        and key not in parent_keys
    ]


def push_unchecked_orphans(world):
    before = world.database()
    after = dict(before)
    for name in ("members", "rentals"):
        remaining_rows = apply_lines(
            world, name, world.applied_lines(name, "delete", override=by_key)
        )
        after[name] = [
            row for row in before[name] if row[world.keys[name][0]] in remaining_rows
        ]
    for fk in world.relations:
        orphans_before, orphans_after = (
            set(map(id, _find_orphans(tables, fk))) for tables in (before, after)
        )
        yield {
            "fk_name": fk.name,
            "orphans_before": len(orphans_before),
            "orphans_after": len(orphans_after),
            "new_orphans": len(orphans_after - orphans_before),
        }


def delete_cascade(world):
    tables = world.database()
    target_ids = {
        line.values["member_id"]
        for line in world.applied_lines("members", "delete", override=by_key)
    }
    frontier, visited = {
        id(row): ("members", row)
        for row in tables["members"]
        if row["member_id"] in target_ids
    }, set()
    for depth in count():
        if not frontier:
            return
        visited |= set(frontier)
        for name, row in frontier.values():
            yield {
                "table_name": name,
                "member_id": row["member_id"],
                "rental_id": row.get("rental_id"),
                "depth": depth,
            }
        children = {}
        for fk in world.relations:
            if deleted_keys := {
                get_values(row, fk.parent_keys)
                for name, row in frontier.values()
                if name == fk.parent
            }:
                children |= {
                    id(row): (fk.child, row)
                    for row in tables[fk.child]
                    if get_values(row, fk.child_keys) in deleted_keys
                }
        frontier = {
            row_id: child for row_id, child in children.items() if row_id not in visited
        }


def prune_orphans(world):
    tables = world.database()
    for round_no in count(1):
        orphans = {
            id(row): fk.child
            for fk in world.relations
            for row in _find_orphans(tables, fk)
        }
        if not orphans:
            break
        for name, orphan_count in Counter(orphans.values()).items():
            tables[name] = [row for row in tables[name] if id(row) not in orphans]
            yield {"table_name": name, "round_no": round_no, "row_count": orphan_count}
    for name, rows in tables.items():
        yield {"table_name": name, "round_no": 0, "row_count": len(rows)}


def subset_extract(world):
    tables = world.database()
    index = {
        name: {get_values(row, pk_columns): row for row in tables[name]}
        for name, pk_columns in world.keys.items()
    }
    lost_rental_ids = {
        row["rental_id"] for row in tables["rentals"] if row["rental_status"] == "lost"
    }
    stack = [
        (name, row)
        for name in ("rentals", "payments")
        for row in tables[name]
        if row["rental_id"] in lost_rental_ids
    ]
    subset = {}
    while stack:
        name, row = stack.pop()
        if row is not None and id(row) not in subset:
            subset[id(row)] = name, ",".join(
                map(str, get_values(row, world.keys[name] or ["rental_id"]))
            )
            foreign_keys = [fk for fk in world.relations if fk.child == name]
            stack += [
                (fk.parent, index[fk.parent].get(get_values(row, fk.child_keys)))
                for fk in foreign_keys
            ]
    for (name, key), row_count in Counter(subset.values()).items():
        yield {"table_name": name, "row_key": key, "row_count": row_count}


def _referral_paths(world):
    """Yield each member's referral chain and the next referrer ID, stopping at a missing referrer or a cycle."""
    referrers = {key: row["referred_by"] for key, row in world.by_id("members").items()}
    for start_id in referrers:
        path, current_id = {}, start_id
        while current_id in referrers and current_id not in path:
            path[current_id], current_id = None, referrers[current_id]
        yield list(path), current_id


def row_load_order(world):
    for path, next_id in _referral_paths(world):
        has_root = next_id not in path[:-1]
        yield {
            "member_id": path[0],
            "load_level": len(path) - 1 if has_root else None,
            "root_id": path[-1] if has_root else None,
        }


def reference_cycles(world):
    for path, next_id in _referral_paths(world):
        if next_id == path[0] and len(path) > 1:
            cycle = {
                "ring_id": min(path),
                "ring_size": len(path),
                "is_deferred": path[0] == min(path),
            }
            yield {"member_id": path[0], "referred_by": path[1]} | cycle


def linked_row_groups(world):
    members = world.by_id("members")
    rentals = world.by_id("rentals")
    edges = [(key, row["referred_by"]) for key, row in members.items()]
    edges += [
        (row["member_id"], rentals.get(row["rental_id"], {}).get("member_id"))
        for row in world.rows("payments")
    ]
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src in members and dst in members:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    rental_counts = Counter(row["member_id"] for row in rentals.values())
    visited = set()
    for start_id in sorted(members):
        component, frontier = set(), {start_id} - visited
        while frontier:
            component |= frontier
            frontier = {dst for src in frontier for dst in neighbours[src]} - component
        visited |= component
        totals = {
            "group_id": start_id,
            "group_members": len(component),
            "group_rentals": sum(rental_counts[key] for key in component),
        }
        yield from ({"member_id": key} | totals for key in component)
