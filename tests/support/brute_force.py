"""Single-process reference implementations of the graph algorithms, neural network and metrics."""

import hashlib
from collections import defaultdict
from functools import cache

import numpy as np


def build_adjacency_sets(pairs):
    neighbors = defaultdict(set)
    for src, dst in pairs:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    return neighbors


def compute_hop_distances(sources, neighbors, max_hops=None):
    """Return each reachable account's hop distance from the nearest source, using breadth-first search."""
    distances, frontier, hops = dict.fromkeys(sources, 0), set(sources), 0
    while frontier and hops != max_hops:
        hops += 1
        frontier = {
            neighbor
            for acct in frontier
            for neighbor in neighbors[acct]
            if neighbor not in distances
        }
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def pairwise_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def compute_confusion_counts(predicted, labels):
    predicted = np.asarray(predicted, bool)
    labels = np.asarray(labels, bool)
    masks = {
        "tp": predicted & labels,
        "fp": predicted & ~labels,
        "fn": ~predicted & labels,
    }
    return {name: int(mask.sum()) for name, mask in masks.items()}


def compute_classification_metrics(tp, fp, fn):
    return {
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
    }


def probability(logits):
    return np.exp(logits[:, 1] - np.logaddexp(logits[:, 0], logits[:, 1]))


def load_saved_tensors(data):
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"])
        for row in data.rows("saved_model")
    }


@cache
def load_stored_graph(data):
    """Build the graph from a dataset's stored features."""
    vectors = {row["acct"]: row["features"] for row in data.rows("saved_features")}
    return DenseGraph(vectors, data.pairs(), data.alerted())


class DenseGraph:
    """In-memory account graph with labels, data splits and reference forward and backward passes."""

    def __init__(self, vectors, pairs, alerted=()):
        self.vectors = vectors
        self.accounts = list(vectors)
        self.features = np.array(list(vectors.values()))
        self.neighbors = build_adjacency_sets(
            pair for pair in pairs if pair[0] in vectors and pair[1] in vectors
        )
        self.position = {acct: index for index, acct in enumerate(self.accounts)}
        self.adjacent = [
            [self.position[neighbor] for neighbor in self.neighbors[acct]]
            for acct in self.accounts
        ]
        self.labels = np.array([int(acct in alerted) for acct in self.accounts])
        self.splits = np.full(len(self.accounts), "test", dtype=object)
        for label in (0, 1):
            indices = sorted(np.flatnonzero(self.labels == label), key=self._digest)
            n_train = 7 * len(indices) // 10
            self.splits[indices[:n_train]] = "train"
            self.splits[indices[n_train : n_train + (len(indices) - n_train) // 2]] = (
                "validation"
            )

    def _digest(self, index):
        return hashlib.md5(f"42:{self.accounts[index]}".encode()).hexdigest()

    def mean(self, values):
        return np.array(
            [
                values[neighbors].sum(axis=0) / max(len(neighbors), 1)
                for neighbors in self.adjacent
            ]
        )

    def forward(self, tensors, training=False, mask_fn=None):
        """Return the logits and each layer's intermediate values."""
        activations, layers = self.features, []
        for k in (1, 2, 3):
            layer = {"h": activations, "m": self.mean(activations)}
            layers.append(layer)
            w_neigh, w_self, bias = (
                tensors[f"conv{k}.{param}"] for param in ("neigh", "self", "bias")
            )
            z = layer["z"] = layer["m"] @ w_neigh + activations @ w_self + bias
            if k < 3:
                mean, var = (
                    (z.mean(0), z.var(0))
                    if training
                    else (tensors[f"bn{k}.mean"], tensors[f"bn{k}.var"])
                )
                layer["u"] = (z - mean) / np.sqrt(var + 1e-5)
                y = layer["y"] = (
                    tensors[f"bn{k}.gamma"] * layer["u"] + tensors[f"bn{k}.beta"]
                )
                layer["gate"] = mask_fn(y, k) if mask_fn else y > 0
                activations = y * layer["gate"]
        return z, layers

    def weights(self, split):
        train_labels = self.labels[self.splits == "train"]
        return np.where(
            self.labels, np.sqrt(np.sum(1 - train_labels) / train_labels.sum()), 1
        ) * (self.splits == split)

    def loss(self, logits, split):
        losses = (
            np.logaddexp(logits[:, 0], logits[:, 1])
            - logits[np.arange(len(logits)), self.labels]
        )
        return float(np.average(losses, weights=self.weights(split)))

    def backward(self, tensors, mask_fn=None):
        """Return the training loss, gradients and updated batch norm running statistics."""
        logits, layers = self.forward(tensors, True, mask_fn)
        logit_grad = (
            (probability(logits) - self.labels)
            * self.weights("train")
            / self.weights("train").sum()
        )
        grad = np.column_stack([-logit_grad, logit_grad])
        gradients = {}
        running_stats = {}
        for k, layer in zip((3, 2, 1), reversed(layers)):
            if k < 3:
                grad = grad * layer["gate"]
                u = layer["u"]
                z = layer["z"]
                gradients[f"bn{k}.gamma"], gradients[f"bn{k}.beta"] = (grad * u).sum(
                    0
                ), grad.sum(0)
                grad = grad - grad.mean(0) - u * (grad * u).mean(0)
                grad = grad * tensors[f"bn{k}.gamma"] / np.sqrt(z.var(0) + 1e-5)
                running_stats[f"bn{k}.mean"] = 0.9 * tensors[
                    f"bn{k}.mean"
                ] + 0.1 * z.mean(0)
                running_stats[f"bn{k}.var"] = 0.9 * tensors[f"bn{k}.var"] + 0.1 * z.var(
                    0, ddof=1
                )
            gradients[f"conv{k}.neigh"], gradients[f"conv{k}.self"] = (
                layer["m"].T @ grad,
                layer["h"].T @ grad,
            )
            gradients[f"conv{k}.bias"] = grad.sum(0)
            neigh_grad = grad @ tensors[f"conv{k}.neigh"].T
            grad = grad @ tensors[f"conv{k}.self"].T
            for row, neighbors in zip(neigh_grad, self.adjacent):
                grad[neighbors] += row / max(len(neighbors), 1)
        return self.loss(logits, "train"), gradients, running_stats

    def train(self, tensors, epochs):
        """Train with Adam and no dropout, yielding the pre-update loss and updated tensors each epoch."""
        first_moment = defaultdict(float)
        second_moment = defaultdict(float)
        for epoch in range(1, epochs + 1):
            loss, gradients, running_stats = self.backward(tensors)
            tensors = tensors | running_stats
            for name, gradient in gradients.items():
                regularized_grad = gradient + 1e-5 * tensors[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * regularized_grad
                second_moment[name] = (
                    0.999 * second_moment[name] + 0.001 * regularized_grad**2
                )
                denominator = np.sqrt(second_moment[name] / (1 - 0.999**epoch)) + 1e-8
                tensors[name] = (
                    tensors[name]
                    - 0.001 * first_moment[name] / (1 - 0.9**epoch) / denominator
                )
            yield loss, tensors

    def probabilities(self, tensors):
        return dict(zip(self.accounts, probability(self.forward(tensors)[0]).tolist()))

    def rows(self, **columns):
        """Return one dict per account from column arrays aligned with ``self.accounts``."""
        values = [np.asarray(array).tolist() for array in columns.values()]
        return [
            dict(zip(["acct", *columns], row)) for row in zip(self.accounts, *values)
        ]
