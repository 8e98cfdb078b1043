"""Metric trees built from the middle out, for assigning many points to their nearest entries.

A tree's balls cache the sum and number of their points. They are made from
anchors: points far from each other that own what lies nearest to them. The balls
of the anchors are merged in pairs into larger ones, and cut into smaller ones by
anchors of their own while they hold many points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_POINTS = 128


def owners(points: np.ndarray, anchors: int) -> np.ndarray:
    """For each point the anchor that owns it. Each new anchor is the point farthest from its owner; it takes
    only points that are farther from their owner than half the way between the two anchors."""
    distance = np.linalg.norm(points - points[0], axis=1)
    owner = np.zeros(len(points), np.int64)
    at = [0]
    while len(at) < anchors and distance.max() > 0:
        new = int(distance.argmax())
        half_way = np.linalg.norm(points[at] - points[new], axis=1) / 2
        doubtful = np.flatnonzero(distance > half_way[owner])
        nearer = np.linalg.norm(points[doubtful] - points[new], axis=1)
        won = nearer < distance[doubtful]
        distance[doubtful[won]] = nearer[won]
        owner[doubtful[won]] = len(at)
        at.append(new)
    return owner


@dataclass
class Tree:
    """Balls as rows of arrays; a ball's points are ``order[first:last]`` and ``halves`` its two smaller balls, or -1."""

    points: np.ndarray
    order: np.ndarray = field(init=False)
    centre: np.ndarray = field(init=False)
    radius: np.ndarray = field(init=False)
    sums: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    last: np.ndarray = field(init=False)
    halves: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        balls: list[tuple] = []  # centre, radius, sum, members or None, halves
        root = grow(self.points, self.points.astype(float), np.arange(len(self.points)), balls)
        self.centre = np.array([b[0] for b in balls])
        self.radius = np.array([b[1] for b in balls])
        self.sums = np.array([b[2] for b in balls])
        self.halves = np.array([b[4] for b in balls])
        self.first, self.last = np.zeros((2, len(balls)), np.int64)
        leaves, length, waiting = [], 0, [root]
        while waiting:  # depth first, so that the points of a ball are neighbours
            ball = waiting.pop()
            self.first[ball] = length
            if balls[ball][3] is None:
                waiting += reversed(balls[ball][4])
            else:
                leaves.append(balls[ball][3])
                length += len(leaves[-1])
                self.last[ball] = length
        for ball, (*_, halves) in enumerate(balls):  # halves come before the ball that holds them
            if halves[0] >= 0:
                self.last[ball] = self.last[list(halves)].max()
        self.order = np.concatenate(leaves)
        self.root = root


def grow(points: np.ndarray, exact: np.ndarray, members: np.ndarray, balls: list[tuple]) -> int:
    """Adds the balls over ``members`` to ``balls`` and returns the number of the largest."""
    inside = exact[members]
    owner = owners(inside, int(np.ceil(np.sqrt(len(members))))) if len(members) > LEAF_POINTS else np.zeros(len(members), np.int64)
    if not owner.any():
        centre = inside.mean(0)
        balls.append((centre, np.linalg.norm(inside - centre, axis=1).max(), points[members].sum(0), members, (-1, -1)))
        return len(balls) - 1
    return merge([grow(points, exact, members[owner == a], balls) for a in range(owner.max() + 1) if (owner == a).any()], balls)


def merge(tops: list[int], balls: list[tuple]) -> int:
    """Joins the two balls that fit into the smallest one, until one is left."""
    number = np.array(tops)
    centre, radius = np.array([balls[b][0] for b in tops]), np.array([balls[b][1] for b in tops])
    joint = np.linalg.norm(centre[:, None] - centre[None], axis=2) + radius[:, None] + radius[None]
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(tops) - 1):
        a, b = divmod(int(joint.argmin()), len(tops))
        halves = (int(number[a]), int(number[b]))
        # The smallest ball around both: its surface touches the far side of each.
        between = np.linalg.norm(centre[a] - centre[b])
        wide = max(radius[a], radius[b], (between + radius[a] + radius[b]) / 2)
        towards = min(1.0, max(0.0, (wide - radius[a]) / between)) if between else 0.0
        centre[a] = centre[a] + towards * (centre[b] - centre[a])
        radius[a] = wide * (1 + 1e-12)
        balls.append((centre[a].copy(), radius[a], balls[halves[0]][2] + balls[halves[1]][2], None, halves))
        number[a] = len(balls) - 1
        joint[a] = joint[:, a] = np.linalg.norm(centre - centre[a], axis=1) + radius + radius[a]
        joint[b] = joint[:, b] = joint[a, a] = np.inf
        radius[b] = np.inf
    return int(number[a]) if len(tops) > 1 else tops[0]


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry (of equally near ones the first), and the sum and number of each entry's points.

    Balls are visited from the largest down. Each inherits the entries that may own points of the ball around it
    and strikes out those that are farther than another one from all its points. A ball left with one entry is
    owned as a whole, and its cached sum counts; points of the smallest balls are compared one by one."""
    count, exact = len(entries), entries.astype(float)
    apart = np.linalg.norm(exact[:, None] - exact[None], axis=2)
    nearest = np.empty(len(tree.points), np.int64)
    sums, members = np.zeros_like(entries), np.zeros(count, np.int64)
    balls, maybe = np.array([tree.root]), np.ones((1, count), bool)
    while len(balls):
        far = ((tree.centre[balls][:, None] - exact[None]) ** 2).sum(2)
        best = np.where(maybe, far, np.inf).argmin(1)
        least = far[np.arange(len(balls)), best][:, None]
        slack = 1e-9 * (1 + far + tree.radius[balls][:, None] ** 2)
        maybe &= far - least <= 2 * tree.radius[balls][:, None] * apart[best] + slack
        owned = maybe.sum(1) == 1
        np.add.at(sums, best[owned], tree.sums[balls[owned]])
        np.add.at(members, best[owned], (tree.last - tree.first)[balls[owned]])
        for ball, entry in zip(balls[owned], best[owned], strict=True):
            nearest[tree.order[tree.first[ball]:tree.last[ball]]] = entry
        small = ~owned & (tree.halves[balls, 0] < 0)
        for ball, entries_left in zip(balls[small], maybe[small], strict=True):
            inside, left = tree.order[tree.first[ball]:tree.last[ball]], np.flatnonzero(entries_left)
            points = tree.points[inside]
            won = left[((points[:, None] - entries[left][None]) ** 2).sum(2).argmin(1)]
            nearest[inside] = won
            np.add.at(sums, won, points)
            members += np.bincount(won, minlength=count)
        deeper = ~owned & ~small
        balls, maybe = tree.halves[balls[deeper]].ravel(), np.repeat(maybe[deeper], 2, axis=0)
    return nearest, sums, members
