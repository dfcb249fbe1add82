"""Random operator request generators and sequential pure-Python reference implementations."""

import random
from datetime import date, timedelta

from tests.support import DAY, timestamp_at

IDEMPOTENCY_WINDOW = timedelta(days=1)


def sort_requests(requests):
    return sorted(
        requests, key=lambda request: (request["received_at"], request["request_id"])
    )


def make_stock_request(request_id, route, quantity, seconds=0, **overrides):
    """Build a stock request with valid defaults and optional field overrides."""
    lot = {
        "product_id": "p1",
        "warehouse_id": "w1",
        "batch_number": "b1",
        "expiry_date": date(2027, 1, 31),
    }
    request_fields = {
        "request_id": request_id,
        "route": f"stock_{route}",
        "quantity": quantity,
        "received_at": timestamp_at(seconds),
    }
    return {
        **lot,
        "sale_id": "sale1",
        "reason": "AUDIT",
        "supplier_id": "s1",
        **request_fields,
        **overrides,
    }


def random_stock_requests(seed, count, receipt_fraction):
    """Generate valid requests with coarse timestamps; about half share a lot and a third share an idempotency key."""
    rng = random.Random(seed)
    requests = []
    for request_id in range(count):
        is_receipt = rng.random() < receipt_fraction
        route = (
            "received"
            if is_receipt
            else rng.choice(["sold", "sold", "expired", "adjusted"])
        )
        requests.append(
            make_stock_request(
                request_id,
                route,
                rng.randint(1, 9) * (1 if route == "received" else rng.choice([1, -1])),
                rng.randrange(40) * DAY // 4,
                batch_number=rng.choice(["busy", f"b{rng.randrange(8)}"]),
                idempotency_key=rng.choice(
                    [None, " common ", f"key{rng.randrange(12)}"]
                ),
            )
        )
    return requests


def replay_stock(requests):
    """Replay well-formed requests and return each outcome and resulting stock level, keyed by request ID."""
    stock, accepted, outcomes = {}, [], {}
    for request in sort_requests(requests):
        lot, route, quantity = (
            request["batch_number"],
            request["route"],
            request["quantity"],
        )
        key, received_at = (request.get("idempotency_key") or "").strip(), request[
            "received_at"
        ]
        is_outbound = route in ("stock_sold", "stock_expired")
        if key and any(
            (lot, key) == accepted_key
            and received_at - accepted_at <= IDEMPOTENCY_WINDOW
            for accepted_key, accepted_at in accepted
        ):
            outcome = "replayed"
        elif route != "stock_received" and lot not in stock:
            outcome = "unknown_lot"
        elif is_outbound and abs(quantity) > stock[lot]:
            outcome = "insufficient_stock"
        else:
            outcome = "accepted"
            stock[lot] = max(
                0, stock.get(lot, 0) + (-abs(quantity) if is_outbound else quantity)
            )
            accepted.append(((lot, key), received_at))
        outcomes[request["request_id"]] = (
            outcome,
            stock[lot] if outcome == "accepted" else None,
        )
    return outcomes


def replay_retries(requests):
    """Map each request ID to the ID of the executed request, deduplicating retries by idempotency key."""
    executed_by_key, executed_request_ids = {}, {}
    for request in sort_requests(requests):
        key = (request.get("idempotency_key") or "").strip()
        if (
            not key
            or key not in executed_by_key
            or request["received_at"] - executed_by_key[key]["received_at"]
            > IDEMPOTENCY_WINDOW
        ):
            executed_by_key[key] = request
        executed_request_ids[request["request_id"]] = executed_by_key[key]["request_id"]
    return executed_request_ids


def random_orders_and_requests(seed):
    """Generate orders in every status and requests; about a third target one order and some have a null or unknown order ID."""
    rng = random.Random(seed)
    statuses = ["DRAFT", "DRAFT", "APPROVED", "SENT", "RECEIVED", "CANCELLED"] * 5
    order_defaults = {
        "product_id": "p1",
        "warehouse_id": "w1",
        "supplier_id": "s1",
        "ordered_quantity": 40,
    }
    orders = [
        {"po_id": f"order{n}", "status": status, **order_defaults}
        for n, status in enumerate(statuses)
    ]
    routes = ["order_approve", "order_send", "order_receive"] * 3 + ["order_cancel"]
    requests = [
        {
            "request_id": request_id,
            "received_at": timestamp_at(rng.randrange(30)),
            "route": rng.choice(routes),
            "po_id": rng.choice(
                ["order0"] * 16
                + [None, "unknown", *(order["po_id"] for order in orders)]
            ),
            "operator_name": rng.choice([None, "asha"]),
        }
        for request_id in range(300)
    ]
    return orders, requests


def random_policies_and_requests(seed):
    """Generate stored policies and policy requests.

    Several policies are active for the same product and warehouse, and some requests have missing or invalid settings.
    """
    rng = random.Random(seed)

    def make_policy_key():
        return {
            "product_id": rng.choice(["busy", f"p{rng.randrange(40)}"]),
            "warehouse_id": "w1",
        }

    policy_defaults = {
        "reorder_point": 5,
        "reorder_quantity": 5,
        "lead_time_days": 5,
        "preferred_supplier_id": None,
    }
    policies = [
        {
            "policy_id": n,
            **make_policy_key(),
            **policy_defaults,
            "active": rng.random() < 0.7,
            "updated_at": timestamp_at(500),
        }
        for n in range(80)
    ]
    requests = [
        {
            "request_id": request_id,
            "received_at": timestamp_at(rng.randrange(60)),
            "route": rng.choice(
                ["policy_create"] * 3 + ["policy_update", "policy_deactivate"]
            ),
            "policy_id": rng.choice([None, *range(90)]),
            **make_policy_key(),
            **{
                name: rng.choice([None, None, -1, 0, *range(1, 12)])
                for name in list(policy_defaults)[:3]
            },
            "supplier_id": rng.choice([None, "s1", "s2"]),
        }
        for request_id in range(400)
    ]
    return policies, requests


def replay_policies(policies, requests):
    """Replay requests and return each policy's final state as a dict, keyed by (origin, source ID)."""
    state = {("stored", policy["policy_id"]): dict(policy) for policy in policies}
    min_values = {"reorder_point": 0, "reorder_quantity": 1, "lead_time_days": 1}
    for request in sort_requests(requests):
        raw_settings = {
            **{name: request[name] for name in min_values},
            "preferred_supplier_id": request["supplier_id"],
        }
        settings = {
            name: value for name, value in raw_settings.items() if value is not None
        }
        is_valid = all(
            settings.get(name, min_value) >= min_value
            for name, min_value in min_values.items()
        )
        target_policy = state.get(("stored", request["policy_id"]))
        received_at = request["received_at"]
        if request["route"] == "policy_deactivate" and target_policy:
            target_policy.update(active=False, updated_at=received_at)
        elif (
            request["route"] == "policy_update"
            and target_policy
            and settings
            and is_valid
        ):
            target_policy.update(settings, updated_at=received_at)
        elif (
            request["route"] == "policy_create"
            and is_valid
            and {"reorder_point", "reorder_quantity"} <= set(settings)
        ):
            for policy in state.values():
                if policy["active"] and policy["product_id"] == request["product_id"]:
                    policy.update(active=False, updated_at=received_at)
            new_policy = {
                **request,
                **raw_settings,
                "lead_time_days": 7,
                **settings,
                "active": True,
                "updated_at": received_at,
            }
            state["created", request["request_id"]] = new_policy
    return state
