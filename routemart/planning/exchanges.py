"""Local search that moves and swaps outlets between the routes of one territory."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from routemart.functions.geo import EARTH_RADIUS_KM

# Gains below this threshold are treated as rounding errors.
_EPSILON = 1e-6


@dataclass(frozen=True)
class RebalancingPolicy:
    """Workload tolerance, distance limit and move penalty for route rebalancing."""

    # A territory is balanced once every route is within this fraction of the mean workload.
    tolerance: float = 0.1
    # No outlet is reassigned to a route whose centre is further away than this.
    max_reach_km: float = 40.0
    # Penalty for reassigning an outlet to another rep, as extra distance from its route.
    move_km: float = 10.0


class Territory:
    """Routes and the batches of similar outlets that can be reassigned between them.

    ``lots`` has one row per route, with its centre and zero outlets, and one per ``lot`` of a
    route: a count of nearby ``outlets`` that need the same number of ``visits``.
    """

    def __init__(self, lots: pd.DataFrame, policy: RebalancingPolicy):
        self.policy = policy
        lots = lots.sort_values(["route", "lot", "visits"])
        routes = lots[lots.outlets == 0]
        self.lots = lots[lots.outlets > 0]
        self.routes = pd.Index(routes.route)
        self.centres, self.places = _to_unit_vectors(routes), _to_unit_vectors(
            self.lots
        )
        self.visits = self.lots.visits.to_numpy()
        self.origin = self.routes.get_indexer(self.lots.route)
        # Size 0 means no transfer, so a one-way move is a special case of a swap.
        self.sizes = np.unique([0, *self.visits])

        self.lot, self.route = np.arange(len(self.lots)), self.origin.copy()
        self.outlets = self.lots.outlets.to_numpy(copy=True)
        loads = np.bincount(self.route, self.visits * self.outlets, len(self.routes))
        self.excess = loads - loads.mean()
        self.slack = policy.tolerance * loads.mean() + 1e-9

    def improve(self) -> None:
        """Apply swaps until none improves workload balance, then until none reduces distance."""
        for step in (self._even_out, self._tidy):
            while any(
                [step(route) for route in np.argsort(-abs(self.excess), kind="stable")]
            ):
                pass

    def transfers(self) -> pd.DataFrame:
        """Return the ``outlets`` moved per lot and ``to_route``; ``skipped`` is their lot offset."""
        moved = (self.route != self.origin[self.lot]) & (self.outlets > 0)
        lot_keys = ["route", "lot", "visits"]
        moves = self.lots.iloc[self.lot[moved]][lot_keys]
        moves = moves.assign(
            to_route=self.routes[self.route[moved]], outlets=self.outlets[moved]
        )
        return moves.assign(
            skipped=moves.groupby(lot_keys).outlets.cumsum() - moves.outlets
        )

    def _even_out(self, route: int) -> bool:
        """Apply the swap with the largest reduction in squared excess workload per unit cost."""
        if abs(self.excess[route]) <= self.slack:
            return False
        cost, load_delta, outgoing, incoming = self._swaps(route)
        gain = load_delta * (self.excess[route] - self.excess - load_delta)
        score = np.where(gain > _EPSILON, gain / cost.clip(min=_EPSILON), 0)
        out_idx, in_idx, other = np.unravel_index(score.argmax(), score.shape)
        if score.max() > 0:
            step = load_delta[out_idx, in_idx, 0]
            num_swaps = max(
                1, int(min(self.excess[route] / step, -self.excess[other] / step))
            )
            self._swap(
                route,
                other,
                outgoing[out_idx, other],
                incoming[in_idx, other],
                num_swaps,
            )
        return score.max() > 0

    def _tidy(self, route: int) -> bool:
        """Apply the swap that saves most distance and takes no route further out of tolerance."""
        cost, load_delta, outgoing, incoming = self._swaps(route)
        limits = np.maximum(abs(self.excess), self.slack)
        direction = np.sign(load_delta)
        route_headroom = limits[route] + direction * self.excess[route]
        headroom = np.minimum(route_headroom, limits - direction * self.excess)
        max_swaps = np.where(
            load_delta == 0,
            self.outlets.sum(),
            headroom // np.maximum(abs(load_delta), 1),
        )
        cost = np.where(max_swaps > 0, cost, np.inf)
        out_idx, in_idx, other = best = np.unravel_index(cost.argmin(), cost.shape)
        if cost[best] < -_EPSILON:
            self._swap(
                route,
                other,
                outgoing[out_idx, other],
                incoming[in_idx, other],
                int(max_swaps[best]),
            )
        return cost[best] < -_EPSILON

    def _swaps(self, route: int) -> tuple[np.ndarray, ...]:
        """Find a route's lowest-cost swaps by outgoing size, incoming size and other route.

        Returns their cost, the workload they shift to the other route, and the batches involved.
        """
        active = np.flatnonzero(self.outlets > 0)
        own_batches, other_batches = (
            active[self.route[active] == route],
            active[self.route[active] != route],
        )
        own_batches, to_routes = (
            grid.ravel()
            for grid in np.meshgrid(own_batches, np.arange(len(self.routes)))
        )
        out_cost, outgoing = self._cheapest(
            own_batches, to_routes, self._cost(own_batches, to_routes)
        )
        in_cost, incoming = self._cheapest(
            other_batches, self.route[other_batches], self._cost(other_batches, route)
        )
        cost = out_cost[:, None] + in_cost
        cost[:, :, route] = np.inf
        return (
            cost,
            np.subtract.outer(self.sizes, self.sizes)[:, :, None],
            outgoing,
            incoming,
        )

    def _cost(self, batches: np.ndarray, to_route: np.ndarray | int) -> np.ndarray:
        lots = self.lot[batches]
        from_route = self.route[batches]
        old_km, new_km = (
            _distance_km(self.places[lots], self.centres[route])
            for route in (from_route, to_route)
        )
        # A route with no centre yet takes the location of its first outlet.
        new_km = np.where(np.isnan(new_km), old_km, new_km)
        net_moves = (to_route != self.origin[lots]).astype(int) - (
            from_route != self.origin[lots]
        )
        cost = new_km - old_km + self.policy.move_km * net_moves
        return np.where(new_km <= self.policy.max_reach_km, cost, np.inf)

    def _cheapest(
        self, batches: np.ndarray, other_routes: np.ndarray, costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum of ``costs`` and its batch for each size and other route."""
        shape = len(self.sizes), len(self.routes)
        min_costs = np.full(shape, np.inf)
        best_batches = np.full(shape, -1)
        min_costs[0] = 0
        order = np.argsort(costs, kind="stable")
        flat_idx = (
            np.searchsorted(self.sizes, self.visits[self.lot[batches]]) * shape[1]
            + other_routes
        )
        flat_idx, first_idx = np.unique(flat_idx[order], return_index=True)
        min_costs.put(flat_idx, costs[order[first_idx]])
        best_batches.put(flat_idx, batches[order[first_idx]])
        return min_costs, best_batches

    def _swap(
        self, route: int, other: int, outgoing: int, incoming: int, num_swaps: int
    ) -> None:
        moves = [
            (batch, to_route)
            for batch, to_route in ((outgoing, other), (incoming, route))
            if batch >= 0
        ]
        num_swaps = min(num_swaps, *(self.outlets[batch] for batch, _ in moves))
        for batch, to_route in moves:
            lot = self.lot[batch]
            self.excess[self.route[batch]] -= num_swaps * self.visits[lot]
            self.excess[to_route] += num_swaps * self.visits[lot]
            self.outlets[batch] -= num_swaps
            self.lot, self.route = np.append(self.lot, lot), np.append(
                self.route, to_route
            )
            self.outlets = np.append(self.outlets, num_swaps)
            if np.isnan(self.centres[to_route]).any():
                self.centres[to_route] = self.places[lot]


def _to_unit_vectors(points: pd.DataFrame) -> np.ndarray:
    """Convert points to unit vectors. A missing coordinate makes every distance to a point NaN."""
    lat, lon = np.radians(points[["latitude", "longitude"]].to_numpy(float)).T
    cos_lat = np.cos(lat)
    return np.column_stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def _distance_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    chord = np.linalg.norm(a - b, axis=-1)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))
