"""Training the linear + neural classifier as Spark jobs, one per epoch or for several short ones.

Every step of the optimisers covers one mini-batch of the whole training set, however many tasks share the work. An epoch
is a barrier stage: its tasks run side by side, each computes the gradients of its part of the mini-batch, they exchange
them (``BarrierTaskContext.allGather``), and each applies the sum to its own copy of the parameters. So the copies stay
equal, and one task or many give the same model within rounding. At the end of an epoch each task writes its part of the
parameters, and that table in the shared work folder is the epoch's checkpoint.

An exchange after every step does not pay for small mini-batches. So if a set has many of them, several trainers go through
an epoch side by side, each with whole mini-batches of its own, and Spark averages their parameters into the checkpoint. A slot or
an embedding row is averaged over those trainers that met it. They multiply matrices in single precision. The number of trainers depends on the data and the settings
only, so the model is the same on any cluster.

The training rows are stored once in a compact form with a random position; every epoch visits the positions in another
order. Examples never reach the driver. The parameters are a table, too; they pass the driver in pieces of limited size on
their way to the tasks. Their number is bounded by the feature spec (bucket counts and layer sizes), never by the data.

A run resumes from its last complete checkpoint: epochs already written are skipped, and because the order of the rows
depends only on the seed and the epoch, a resumed run computes what an uninterrupted one would. Barrier stages need a free
core for every task at once, and clusters without dynamic allocation.
"""

from __future__ import annotations

import base64
import dataclasses
import functools
import json
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.models.numerics import FTRL_INITIAL, RankingModel, added, initial_dense, sigmoid
from feedprep.operators import batching as BT
from feedprep.operators import encoders as E
from feedprep.operators.ordering import with_sums_before
from feedprep.session import path_exists, run_dir

PARAMETER_SCHEMA = "block string, key bigint, values array<double>"
# Parameters as one of several trainers leaves them, in single precision, as they are only averaged.
TRAINER_SCHEMA = "trainer int, trained boolean, block string, key bigint, values array<float>"
# Upper bound on the parameters that every task gets (values and optimiser state).
MAX_BROADCAST_VALUES = 60_000_000
# Parameters that pass the driver at a time.
PIECE_VALUES = 4_000_000
# Neighbouring slots or buckets that are averaged together.
KEYS_AVERAGED = 4096
# What every task needs of a parameter table: the dense layers and the bias. Their size is set by the layers.
SHARED_PARAMETERS = "block like 'dense:%' or block = 'adam_t' or (block = 'linear' and key = -1)"
# A slot or bucket with more than this share of all look-ups is met by broadcast; there are fewer of them than its inverse.
FREQUENT_SHARE = 1e-4
# Rows that are scored together.
SCORE_ROWS = 1024


@dataclasses.dataclass(frozen=True)
class FitSettings:
    linear: bool = True
    network: bool = True
    epochs: int = 10
    # Epochs trained by one Spark job, with one checkpoint at its end. More than one saves time where an epoch is short.
    epochs_per_job: int = 1
    batch_size: int = 5120
    # Tasks share a mini-batch only if each gets this many rows: an exchange of gradients takes about a second, in which a
    # task works through some 30,000 rows. More data than one task can train on calls for larger mini-batches, and gets
    # more tasks with them. The model does not depend on their number.
    rows_per_task: int = 16384
    # A set with at least twice as many mini-batches an epoch is shared by several trainers, each with this many or more.
    batches_per_trainer: int = 8
    most_trainers: int = 12
    seed: int = 7
    linear_rate: float = 0.01
    network_rate: float = 0.001
    hidden: tuple[int, ...] = (256, 128, 64)
    # The network's embeddings start at this fraction of the encoder's starting vectors.
    embedding_start_scale: float = 0.1

    def numerics(self, spec: E.FeatureSpec) -> dict:
        return {
            "linear": self.linear, "network": self.network, "hidden": list(self.hidden),
            "linear_rate": self.linear_rate, "network_rate": self.network_rate,
            "embedding_dims": [h.embedding_dim for h in spec.hashed],
            "embedding_start_scale": self.embedding_start_scale,
            "dense_width": len(spec.numeric) + spec.dense_width,
        }


def param_bound(spec: E.FeatureSpec, settings: FitSettings) -> int:
    """Most parameter values (with optimiser state) a model of this spec can hold."""
    sizes = [spec.deep_width, *settings.hidden, 1]
    dense = sum(a * b + b for a, b in zip(sizes[:-1], sizes[1:]))
    emb = sum(h.buckets * h.embedding_dim for h in spec.hashed)
    return 3 * (dense + emb) + 3 * (spec.wide_width + 1)


def encode_for_model(examples: DataFrame, spec: E.FeatureSpec = E.SONG_FEED,
                     keep: list[str] = ("file_name", "line_no")) -> DataFrame:
    """Wide slots, dense part, id buckets and starting embeddings of each example."""
    return E.encode(examples, spec, keep=list(keep))


def encode_for_training(examples: DataFrame, spec: E.FeatureSpec = E.SONG_FEED,
                        keep: list[str] = ("file_name", "line_no")) -> DataFrame:
    """What :func:`fit` needs of each example; a fraction of the size and cost of :func:`encode_for_model`."""
    return E.encode_compact(examples, spec, keep=list(keep))


def training_rows(encoded: DataFrame, seed: int, key: list[str]) -> DataFrame:
    """What the trainer keeps of encoded examples: a random ``position`` from 0, and only the dense values that are not zero."""
    if "dense_part" in encoded.columns:
        places = F.filter(F.sequence(F.lit(0), F.size("dense_part") - 1), lambda i: F.col("dense_part")[i] != 0)
        encoded = encoded.withColumns({"dense_at": places, "dense_value": F.filter("dense_part", lambda x: x != 0)})
    rows = encoded.select(*key, F.col("label").cast("int").alias("label"), F.col("wide_slots").cast("array<int>").alias("wide_slots"), "dense_at", "dense_value",
                          F.col("id_buckets").cast("array<int>").alias("id_buckets"))
    placed = BT.positions(rows, [], BT.order_hash(seed, 0, key), key=key)
    return placed.withColumn("position", F.col("position") - 1).drop(*key)


# ------------------------------------------------------------ arrow batches


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width).astype(float)


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(offsets)
    width = max(int(lengths.max()) if len(lengths) else 0, 1)
    mask = np.arange(width)[None, :] < lengths[:, None]
    slots = np.full((len(lengths), width), -1, dtype=np.int64)
    slots[mask] = values
    return slots, mask


def _batch(table: pa.Table, settings: dict) -> dict:
    """Arrays of some encoded examples, or of some training rows, which have no starting embeddings."""
    slots, mask = _slots(table.column("wide_slots").combine_chunks())
    batch = {"label": table.column("label").to_numpy().astype(float), "slots": slots, "mask": mask,
             "buckets": _matrix(table.column("id_buckets").combine_chunks(), len(settings["embedding_dims"])).astype(np.int64)}
    if "dense_part" in table.column_names:
        batch["dense"] = _matrix(table.column("dense_part").combine_chunks(), settings["dense_width"])
        batch["initial"] = _matrix(table.column("embedding_part").combine_chunks(), sum(settings["embedding_dims"]))
    else:
        at = table.column("dense_at").combine_chunks()
        row = np.repeat(np.arange(len(table)), at.value_lengths().to_numpy())
        batch["dense"] = np.zeros((len(table), settings["dense_width"]))
        batch["dense"][row, at.flatten().to_numpy()] = table.column("dense_value").combine_chunks().flatten().to_numpy()
    return batch


def _by_step(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each step, from rows sorted by ``step``."""
    step, pending = None, []
    for rb in batches:
        steps = rb.column("step").to_numpy()
        start = 0
        while start < len(steps):
            stop = int(np.searchsorted(steps, steps[start], side="right"))
            if pending and steps[start] != step:
                yield step, pa.Table.from_batches(pending)
                pending = []
            step = int(steps[start])
            pending.append(rb.slice(start, stop - start))
            start = stop
    if pending:
        yield step, pa.Table.from_batches(pending)


def _parameter_batches(model: RankingModel, part: int = 0, parts: int = 1) -> Iterator[pa.RecordBatch]:
    """Rows of the parameter table (``PARAMETER_SCHEMA``), or one of several parts of it."""
    for block, keys, rows in model.parameters(part, parts):
        ends = np.arange(len(keys) + 1, dtype=np.int32) * rows.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array([block] * len(keys), pa.string()), pa.array(keys, pa.int64()),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))], ["block", "key", "values"])


def _trainer_batches(model: RankingModel, trainer: int, trainers: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``TRAINER_SCHEMA``; parameters that a trainer did not meet come from only one of them."""
    for block, keys, rows, trained in model.own_parameters(trainer, trainers):
        ends = np.arange(len(keys) + 1, dtype=np.int32) * rows.shape[1]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(keys), trainer, dtype=np.int32)), pa.array(trained), pa.array([block] * len(keys), pa.string()), pa.array(keys, pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel().astype(np.float32)))], ["trainer", "trained", "block", "key", "values"])


def _averaged(parts: DataFrame) -> DataFrame:
    """One parameter table from those of several trainers: the mean over the trainers that trained a row, if any did."""
    def mean(table: pa.Table) -> pa.Table:
        keys, trained = table.column("key").to_numpy(), table.column("trained").to_numpy()
        order = np.lexsort((table.column("trainer").to_numpy(), keys))
        keys, trained = keys[order], trained[order]
        values = table.column("values").combine_chunks().flatten().to_numpy().astype(float).reshape(len(keys), -1)[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        met = np.repeat(np.logical_or.reduceat(trained, starts), np.diff(np.append(starts, len(keys))))
        counted = (trained | ~met).astype(float)[:, None]
        means = np.add.reduceat(values * counted, starts) / np.add.reduceat(counted, starts)
        ends = np.arange(len(starts) + 1, dtype=np.int32) * means.shape[1]
        return pa.table({"block": pa.array([table.column("block")[0].as_py()] * len(starts), pa.string()), "key": pa.array(keys[starts]),
                         "values": pa.ListArray.from_arrays(pa.array(ends), pa.array(means.ravel()))})

    return parts.groupBy("block", F.floor(F.col("key") / KEYS_AVERAGED)).applyInArrow(mean, PARAMETER_SCHEMA)


def _train_together(pieces: list[Broadcast], settings: dict, steps: int, tasks: int, trainers: int):
    """One task of an epoch: its part of every mini-batch, and at the end its part of the parameters.

    With several trainers it has whole mini-batches, and leaves what it has trained. Memory holds one part of a mini-batch,
    the gradients of all parts, and the model.
    """
    def run(batches):
        context = BarrierTaskContext.get() if tasks > 1 else None
        model = RankingModel(_sent_state(pieces), settings | {"single_precision": trainers > 1})
        parts = _by_step(batches)
        part = next(parts, None)
        for step in range(steps):
            mine = None
            if part is not None and part[0] == step:
                mine = model.gradients(_batch(part[1], settings))
                part = next(parts, None)
            if context:
                messages = context.allGather(base64.b64encode(pickle.dumps(mine)).decode())
                gathered = [pickle.loads(base64.b64decode(m)) for m in messages]
            else:
                gathered = [mine]
            model.apply(added([g for g in gathered if g is not None]))
        if trainers > 1:
            yield from _trainer_batches(model, TaskContext.get().partitionId(), trainers)
        else:
            yield from _parameter_batches(model, context.partitionId() if context else 0, tasks)

    return run


# -------------------------------------------------------------- parameters


def input_moments(rows: DataFrame, count: int, spec: E.FeatureSpec) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of the dense network inputs over the ``count`` training rows.

    One aggregation of the values that are not zero, keyed by input position; the result has one row per input, a size set
    by the spec. Embedding inputs keep their own scale (mean 0, standard deviation 1).
    """
    dense = rows.select(F.inline(F.arrays_zip("dense_at", "dense_value")))
    moments = dense.groupBy("dense_at").agg(F.count("*").alias("n"), F.avg("dense_value").alias("m"), F.var_pop("dense_value").alias("v")).collect()
    mean, std = np.zeros(spec.deep_width), np.ones(spec.deep_width)
    std[:len(spec.numeric) + spec.dense_width] = 0.0
    for r in moments:
        share = r["n"] / count
        mean[r["dense_at"]] = share * r["m"]
        std[r["dense_at"]] = math.sqrt(share * r["v"] + share * (1 - share) * r["m"] ** 2)
    return mean, std


def initial_state(spec: E.FeatureSpec, settings: FitSettings, moments=None) -> dict:
    sizes = [spec.deep_width, *settings.hidden, 1]
    mean, std = moments if moments is not None else (None, None)
    dense = initial_dense(settings.seed, sizes, mean, std)
    return {"dense": dense, "dense_m": {}, "dense_v": {}, "adam_t": 0}


def _add_missing(state: dict, block: str, keys: np.ndarray, rows: np.ndarray) -> None:
    held, values = state.get(block, (np.zeros(0, dtype=np.int64), np.zeros((0, rows.shape[1]))))
    new = ~np.isin(keys, held)
    state[block] = np.concatenate([held, keys[new]]), np.concatenate([values, rows[new]])


def starting_parameters(rows: DataFrame, shared: dict, spec: E.FeatureSpec, settings: FitSettings, start: DataFrame | None) -> DataFrame:
    """The parameter table ``start``, or the ``shared`` part of a new one, with a starting value for all else that these rows need."""
    new = []
    if settings.linear:
        slots = rows.select(F.explode("wide_slots").alias("key")).union(rows.sparkSession.range(-1, 0)).distinct()
        new.append(slots.select(F.lit("linear").alias("block"), "key", F.array(F.lit(0.0), F.lit(0.0), F.lit(FTRL_INITIAL)).alias("values")))
    if settings.network:
        buckets = rows.select(F.posexplode(F.col("id_buckets").cast("array<bigint>")).alias("feature", "bucket")).distinct()
        for f, h in enumerate(spec.hashed):
            vector = F.transform(E.initial_embedding(h, F.col("bucket"), spec.seed), lambda x: x * settings.embedding_start_scale)
            new.append(buckets.where(F.col("feature") == f).select(
                F.lit(f"emb{f}").alias("block"), F.col("bucket").alias("key"),
                F.concat(vector, F.array_repeat(F.lit(0.0), 2 * h.embedding_dim)).alias("values")))
    needed = functools.reduce(DataFrame.union, new)
    if start is not None:
        return start.unionByName(needed.join(start.select("block", "key"), ["block", "key"], "left_anti"))
    dense = pa.Table.from_batches(_parameter_batches(RankingModel(shared, settings.numerics(spec)))).combine_chunks()
    return needed.unionByName(rows.sparkSession.createDataFrame(dense, PARAMETER_SCHEMA))


def state_from_table(table: pa.Table) -> dict:
    """Rebuild the parameter state from a (block, key, values) table."""
    state = {"dense": {}, "dense_m": {}, "dense_v": {}, "adam_t": 0}
    blocks = table.column("block").combine_chunks().dictionary_encode()
    for number, block in enumerate(blocks.dictionary.to_pylist()):
        part = table.filter(pa.array(blocks.indices.to_numpy() == number))
        keys = part.column("key").to_numpy()
        order = np.argsort(keys)
        vals = part.column("values").combine_chunks().flatten().to_numpy().reshape(len(keys), -1)[order]
        if block == "adam_t":
            state["adam_t"] = int(round(vals[0, 0]))
        elif block.startswith("dense:"):
            name = block.split(":", 1)[1]
            w, m, v = np.split(vals, 3, axis=1)
            if name.startswith("b"):
                w, m, v = w[0], m[0], v[0]
            state["dense"][name], state["dense_m"][name], state["dense_v"][name] = w, m, v
        else:
            state[block] = (keys[order], vals)
    return state


def _broadcast(parameters: DataFrame, bound: int) -> list[Broadcast]:
    """Send a parameter table to the tasks, in pieces, so that the driver never holds much of it."""
    held = parameters.agg(F.sum(F.size("values"))).first()[0] or 0
    if held > min(bound, MAX_BROADCAST_VALUES):
        raise ValueError(f"model state of {held} values exceeds the broadcast bound")
    pieces = max(-(-held // PIECE_VALUES), 1)
    return [parameters.sparkSession.sparkContext.broadcast(parameters.where(F.pmod("key", F.lit(pieces)) == n).toArrow()) for n in range(pieces)]


def _sent_state(pieces: list[Broadcast]) -> dict:
    return state_from_table(pa.concat_tables([piece.value for piece in pieces]))


# -------------------------------------------------------------------- runs


def _complete_epochs(spark: SparkSession, folder: str, settings: FitSettings) -> int:
    """Number of epochs that the last committed checkpoint covers (its ``_SUCCESS`` marker exists)."""
    return next((n for n in range(settings.epochs, 0, -1) if path_exists(spark, f"{folder}/epoch={n - 1}/_SUCCESS")), 0)


@dataclasses.dataclass
class Model:
    folder: str
    spec: E.FeatureSpec
    settings: FitSettings
    parameters: DataFrame
    # The parameter table, if it is too large for every task; ``parameters`` then has only the shared part of it.
    table: str | None = None
    # What jobs have sent to the tasks, shared by all uses of the model.
    sent: list[Broadcast] = dataclasses.field(default_factory=list)

    def release(self) -> None:
        """Free the parameters that jobs have sent; results that were not stored before can no longer be computed."""
        for piece in self.sent:
            piece.destroy()
        self.sent = []

    @functools.cached_property
    def state(self) -> dict:
        """The parameters as arrays, to look at; jobs send them to their tasks without this."""
        return state_from_table(self.parameters.toArrow())

    @property
    def steps(self) -> int:
        """Optimiser steps that the network has been trained for."""
        return int(round(self.parameters.where("block = 'adam_t'").first()["values"][0]))

    def save_settings(self, spark: SparkSession) -> None:
        meta = {"spec": self.spec.to_json(), "settings": dataclasses.asdict(self.settings)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{self.folder}/model_settings")


def _place_in_epoch(count: int, settings: FitSettings, epoch: int) -> Column:
    """The row's place in the epoch: a permutation of the stored random positions that costs no sort.

    Positions are multiplied by a number without a common factor with ``count``, and shifted.
    """
    rng = np.random.default_rng([settings.seed, epoch])
    largest = max(min(count, (1 << 62) // count), 2)
    factor = int(rng.integers(1, largest))
    while math.gcd(factor, count) != 1:
        factor = factor % (largest - 1) + 1
    return (F.col("position") * factor + int(rng.integers(0, count))) % count


def fit(spark: SparkSession, train: DataFrame, folder: str, spec: E.FeatureSpec = E.SONG_FEED,
        settings: FitSettings = FitSettings(), stop_after: int | None = None, start: Model | None = None,
        key: list[str] = ("file_name", "line_no")) -> Model:
    """Train on encoded rows (see :func:`encode_for_training`; those for scoring will do, too), with checkpoints in ``folder`` after each ``epochs_per_job``.

    ``key`` names the columns that tell the rows apart. ``start`` is a model to train further, with its optimisers' state.
    ``stop_after`` ends the run once that many epochs are complete (as a stopped job would); calling ``fit`` again on the
    same folder resumes. Without training rows the model stays as it started.
    """
    if start and start.table:
        raise ValueError("a model too large for one task can be used but not trained further")
    if not path_exists(spark, f"{folder}/training_rows/_SUCCESS"):
        training_rows(train, settings.seed, list(key)).write.mode("overwrite").parquet(f"{folder}/training_rows")
    rows = spark.read.parquet(f"{folder}/training_rows")
    count = rows.count()
    done = _complete_epochs(spark, folder, settings)
    if not done and not path_exists(spark, f"{folder}/start/_SUCCESS"):
        moments = input_moments(rows, count, spec) if settings.network and count and not start else None
        first = starting_parameters(rows, initial_state(spec, settings, moments), spec, settings, start.parameters if start else None)
        first.write.mode("overwrite").parquet(f"{folder}/start")
    latest = f"{folder}/epoch={done - 1}" if done else f"{folder}/start"
    tasks = max(min(settings.batch_size // settings.rows_per_task, spark.sparkContext.defaultParallelism), 1)
    trainers = 1 if tasks > 1 else max(min(-(-count // settings.batch_size) // settings.batches_per_trainer, settings.most_trainers), 1)
    steps = -(-count // (settings.batch_size * trainers))
    last = min(settings.epochs, settings.epochs if stop_after is None else stop_after)
    if not count and done < last:  # nothing to train on, and Spark may start no task for an empty table
        spark.read.parquet(latest).write.mode("overwrite").parquet(f"{folder}/epoch={last - 1}")
        done, latest = last, f"{folder}/epoch={last - 1}"
    for first in range(done, last, settings.epochs_per_job):
        epochs = range(first, min(first + settings.epochs_per_job, last))
        places = [_place_in_epoch(count, settings, e) for e in epochs]
        visits = [F.struct((F.floor(F.floor(at / trainers) / settings.batch_size) + n * steps).alias("step"), at.alias("at")) for n, at in enumerate(places)]
        dealt = rows.select("*", F.inline(F.array(*visits))).withColumn("task", (F.col("at") % max(tasks, trainers)).cast("int"))
        ordered = dealt.repartitionById(max(tasks, trainers), "task").sortWithinPartitions("step", "at").drop("position", "at", "task")
        pieces = _broadcast(spark.read.parquet(latest), param_bound(spec, settings))
        trained = ordered.mapInArrow(_train_together(pieces, settings.numerics(spec), steps * len(epochs), tasks, trainers),
                                     TRAINER_SCHEMA if trainers > 1 else PARAMETER_SCHEMA, barrier=tasks > 1)
        latest = f"{folder}/epoch={epochs[-1]}"
        (_averaged(trained) if trainers > 1 else trained).write.mode("overwrite").parquet(latest)
        for piece in pieces:
            piece.destroy()
    model = Model(folder, spec, settings, spark.read.parquet(latest))
    model.save_settings(spark)
    return model


def load(spark: SparkSession, folder: str, most_values: int = MAX_BROADCAST_VALUES) -> Model:
    """A saved model: its settings and its last complete checkpoint.

    Of more than ``most_values`` parameters only the shared ones are read; the others stay a table, and examples meet
    theirs in a join.
    """
    meta = json.loads(spark.read.text(f"{folder}/model_settings").first()[0])
    spec = E.FeatureSpec.from_json(meta["spec"])
    raw = meta["settings"]
    raw["hidden"] = tuple(raw["hidden"])
    settings = FitSettings(**raw)
    done = _complete_epochs(spark, folder, settings)
    path = f"{folder}/epoch={done - 1}" if done else f"{folder}/start"
    parameters = spark.read.parquet(path)
    if parameters.agg(F.sum(F.size("values"))).first()[0] > most_values:
        return Model(folder, spec, settings, parameters.where(SHARED_PARAMETERS), path)
    return Model(folder, spec, settings, parameters)


def _with_own_parameters(rows: DataFrame, parameters: DataFrame) -> DataFrame:
    """Add ``held``: the rows of the parameter table for the example's slots and buckets, as far as training met them.

    A slot that most examples have is no bottleneck: frequent ones are sent to all tasks, and only the others are shuffled.
    """
    folder, on = run_dir(rows.sparkSession, "examples_to_join"), ["block", "key"]
    rows.withColumn("_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = rows.sparkSession.read.parquet(f"{folder}/rows")
    slots = F.transform("wide_slots", lambda slot: F.struct(F.lit("linear").alias("block"), slot.cast("long").alias("key")))
    buckets = F.transform("id_buckets", lambda b, f: F.struct(F.concat(F.lit("emb"), f.cast("string")).alias("block"), b.cast("long").alias("key")))
    wanted = rows.select("_id", F.inline(F.concat(slots, buckets)))
    most = FREQUENT_SHARE * (rows.agg(F.sum(F.size("wide_slots") + F.size("id_buckets"))).first()[0] or 0)
    wanted.groupBy(*on).count().where(F.col("count") > most).select(*on).write.parquet(f"{folder}/frequent")
    frequent = F.broadcast(rows.sparkSession.read.parquet(f"{folder}/frequent"))
    found = wanted.join(F.broadcast(parameters.join(frequent, on)), on).unionByName(wanted.join(frequent, on, "left_anti").join(parameters, on))
    held = found.groupBy("_id").agg(F.collect_list(F.struct(*on, "values")).alias("held"))
    return rows.join(held, "_id", "left").drop("_id")


def _map_with_model(spark: SparkSession, model: Model, rows: DataFrame, work, schema: str) -> DataFrame:
    """``work(ranking model, record batch)`` over encoded rows; each task has the whole model, or what its batch needs of it."""
    numerics, by_join = model.settings.numerics(model.spec), model.table is not None
    model.sent = pieces = model.sent or _broadcast(model.parameters, param_bound(model.spec, model.settings))

    def run(batches):
        shared = _sent_state(pieces)
        ranking = None if by_join else RankingModel(shared, numerics)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            if by_join:
                state = dict(shared)
                own = state_from_table(pa.Table.from_batches([pa.RecordBatch.from_struct_array(rb.column("held").flatten())]))
                for block in own.keys() - {"dense", "dense_m", "dense_v", "adam_t"}:
                    _add_missing(state, block, *own[block])
                ranking = RankingModel(state, numerics)
            yield work(ranking, rb)

    if by_join:
        rows = _with_own_parameters(rows, spark.read.parquet(model.table))
    return rows.mapInArrow(run, schema)


def score(spark: SparkSession, model: Model, encoded: DataFrame, keep: list[str] = ("file_name", "line_no", "label")) -> DataFrame:
    """``keep`` columns and ``probability = sigmoid(linear logit + network logit)`` for each encoded row.

    A pure function of the row's features and the model, so partitioning and
    row order never change a probability.
    """
    numerics = model.settings.numerics(model.spec)
    tiny = np.nextafter(0.0, 1.0)

    def probabilities(ranking, rb):
        table, logits = pa.Table.from_batches([rb]), []
        for first in range(0, rb.num_rows, SCORE_ROWS):
            # matrix products round differently for other numbers of rows, so the last block is filled up
            rows = np.minimum(np.arange(first, first + SCORE_ROWS), rb.num_rows - 1)
            logits.append(ranking.logits(_batch(table.take(pa.array(rows)), numerics))[0])
        p = np.clip(sigmoid(np.concatenate(logits)[:rb.num_rows]), tiny, 1.0 - 2.0 ** -53)
        return pa.RecordBatch.from_arrays([*rb.column("kept").flatten(), pa.array(p)], [*keep, "probability"])

    rows = encoded.select(F.struct(*keep).alias("kept"), "label", "wide_slots", "dense_part", "id_buckets", "embedding_part")
    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.select(*keep).dtypes) + ", probability double"
    return _map_with_model(spark, model, rows, probabilities, schema)


def trained_vectors(spark: SparkSession, model: Model, encoded: DataFrame, keep: list[str] = ("file_name", "line_no")) -> DataFrame:
    """``keep`` columns and, for each hashed id, the vector that its bucket has in the model, as ``<id>_emb``.

    Buckets that training never met have the vector from which they would have started.
    """
    widths = [h.embedding_dim for h in model.spec.hashed]
    names = [f"{h.column}_emb" for h in model.spec.hashed]

    def vectors_of(ranking, rb):
        buckets = _matrix(rb.column("id_buckets"), len(widths)).astype(np.int64)
        vectors = np.split(ranking.embeddings(buckets, _matrix(rb.column("embedding_part"), sum(widths))), np.cumsum(widths)[:-1], axis=1)
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(rb.num_rows + 1, dtype=np.int32) * w), pa.array(v.ravel()))
                 for w, v in zip(widths, vectors, strict=True)]
        return pa.RecordBatch.from_arrays([*rb.column("kept").flatten(), *lists], [*keep, *names])

    rows = encoded.select(F.struct(*keep).alias("kept"), F.array().cast("array<bigint>").alias("wide_slots"), "id_buckets", "embedding_part")
    schema = ", ".join([*(f"`{c}` {t}" for c, t in encoded.select(*keep).dtypes), *(f"{n} array<double>" for n in names)])
    return _map_with_model(spark, model, rows, vectors_of, schema)


def full_batch_linear_fit(spark: SparkSession, rows: DataFrame, folder: str, steps: int = 10, rate: float = 0.01) -> DataFrame:
    """``slot``, ``examples``, ``weight``: the linear part after some FTRL steps, each over all rows (``label``, ``wide_slots``) at once.

    Tasks sum the gradients of their rows; Spark adds them up by slot and updates the table of weights, which is stored
    after every step. The number of weights is bounded by the feature spec and checked before they are sent to the tasks.
    Slot -1 is the bias.
    """
    slots = rows.select(F.explode(F.concat(F.array(F.lit(-1).cast("long")), "wide_slots")).alias("slot"))
    table = slots.groupBy("slot").agg(F.count("*").alias("examples")).withColumns(
        {"w": F.lit(0.0), "z": F.lit(0.0), "n": F.lit(FTRL_INITIAL)})
    table.write.mode("overwrite").parquet(f"{folder}/step=0")
    settings = {"linear": True, "network": False, "embedding_dims": [], "hidden": []}
    for step in range(steps):
        before = spark.read.parquet(f"{folder}/step={step}")
        pieces = _broadcast(before.select(F.lit("linear").alias("block"), F.col("slot").alias("key"), F.array("w", "z", "n").alias("values")), MAX_BROADCAST_VALUES)

        def run(batches, pieces=pieces):
            model, total = RankingModel(_sent_state(pieces), settings), None
            for rb in batches:
                if rb.num_rows:
                    where, mask = _slots(rb.column("wide_slots"))
                    found = model.gradients({"label": rb.column("label").to_numpy().astype(float), "slots": where, "mask": mask})
                    total = added([total, found]) if total else found
            if total:
                keys, gradient = total["linear"]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(gradient[:, 0])], ["slot", "part"])

        gradient = rows.select("label", "wide_slots").mapInArrow(run, "slot long, part double").groupBy("slot").agg(F.sum("part").alias("g"))
        grown = before.join(gradient, "slot").withColumn("m", F.col("n") + F.col("g") * F.col("g"))
        moved = grown.withColumn("z", F.col("z") + F.col("g") - F.col("w") * (F.sqrt("m") - F.sqrt("n")) / rate)
        moved.select("slot", "examples", (-rate * F.col("z") / F.sqrt("m")).alias("w"), "z", F.col("m").alias("n")).write.mode(
            "overwrite").parquet(f"{folder}/step={step + 1}")
        for piece in pieces:
            piece.destroy()
    return spark.read.parquet(f"{folder}/step={steps}").select("slot", "examples", F.col("w").alias("weight"))


def _ranked_scores(scored: DataFrame, group: str | None = None) -> DataFrame:
    """Per distinct probability (of each ``group``): ``rows``, ``pos``, ``neg``, and how many rows and negatives lie below and in all."""
    per_score = scored.groupBy(*([group] if group else []), "probability").agg(
        F.count("*").alias("rows"), F.sum("label").cast("long").alias("pos"), F.sum(1 - F.col("label")).cast("long").alias("neg"))
    return with_sums_before(per_score, "probability", ["rows", "neg"], group)


def auc_frame(scored: DataFrame, group: str | None = None) -> DataFrame:
    """Rows, positives and the exact ROC AUC (ties count one half; null for a single class), as one row or one per ``group``."""
    wins = F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))
    return _ranked_scores(scored, group).groupBy(*([group] if group else [])).agg(
        F.sum("rows").alias("rows"), F.sum("pos").alias("positives"),
        F.try_divide(F.sum(wins), F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def calibration_frame(scored: DataFrame, parts: int = 10) -> DataFrame:
    """Predicted and observed positive rate of each tenth of the scores, lowest first; equal scores share a tenth."""
    decile = F.expr(f"1 + {parts} * rows_below div rows_total").cast("int")
    sums = _ranked_scores(scored).groupBy(decile.alias("decile")).agg(
        F.sum("rows").alias("rows"), F.sum("pos").alias("positives"), F.sum(F.col("probability") * F.col("rows")).alias("_sum"))
    return sums.select("decile", "rows", "positives", (F.col("_sum") / F.col("rows")).alias("predicted"), (F.col("positives") / F.col("rows")).alias("observed"))
