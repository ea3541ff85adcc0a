import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from statmill.llm.exchange import Exchange, Grid, serialize_messages, get_receiver


def group_by_receiver(tables):
    messages = pa.concat_tables(tables)
    receivers = messages["receiver"]
    return [
        messages.filter(pc.equal(receivers, receiver))
        for receiver in receivers.unique()
    ]


@pytest.mark.parametrize(
    "n_shards, grid", [(1, (1, 1)), (256, (256, 1)), (257, (17, 2)), (262_144, (64, 3))]
)
def test_grid_minimizes_hops_then_radix(n_shards, grid):
    assert Grid.holding(n_shards, 256) == grid


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="max_fan_out"):
        Grid.holding(2, 1)


@pytest.mark.parametrize("grid", [Grid(1, 1), Grid(7, 1), Grid(5, 2), Grid(3, 3)])
def test_routes_every_row_to_its_target_with_at_most_radix_messages_per_shard(grid):
    exchange = Exchange(grid, [np.int64])
    targets = np.random.default_rng(1).integers(0, grid.n_shards, (grid.n_shards, 200))
    values = np.arange(targets.size).reshape(targets.shape)
    sent = [
        serialize_messages(exchange.send(n, targets[n], [values[n]]))
        for n in range(grid.n_shards)
    ]
    for hop in range(grid.n_hops):
        if hop:
            sent = [
                exchange.relay(messages, hop) for messages in group_by_receiver(sent)
            ]
        assert max(map(len, sent + group_by_receiver(sent))) <= grid.radix
    received = {
        get_receiver(messages): sorted(exchange.receive(messages)[0])
        for messages in group_by_receiver(sent)
    }
    assert received == {n: values[targets == n].tolist() for n in range(grid.n_shards)}
