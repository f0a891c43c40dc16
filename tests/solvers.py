"""Simple, unoptimised reference solvers used to validate the fitted models."""

import numpy as np


def fit_logistic_newton(features, labels):
    """Return the intercept and coefficients minimising log loss plus half the coefficients' squared L2 norm."""
    design = np.c_[np.ones(len(labels)), features]
    penalty = np.diag(np.r_[0, np.ones(features.shape[1])])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * (p * (1 - p))) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights[0], weights[1:]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_multinomial_momentum(features, one_hot_labels):
    """Fit L2-regularised softmax regression by gradient descent with momentum; return intercepts and coefficients."""
    design = np.c_[np.ones(len(one_hot_labels)), features]
    penalty_mask = np.r_[0, np.ones(features.shape[1])][:, None]
    learning_rate = 1 / (np.linalg.norm(design, 2) ** 2 / 2 + 1)
    weights = velocity = np.zeros((design.shape[1], one_hot_labels.shape[1]))
    while True:
        gradient = (
            design.T @ (softmax(design @ weights) - one_hot_labels)
            + penalty_mask * weights
        )
        if np.abs(gradient).max() < 1e-5:
            return weights[0], weights[1:]
        velocity = 0.9 * velocity - learning_rate * gradient
        weights = weights + velocity


def fit_predict_greedy_tree(features, labels, is_train, depth):
    """Fit a tree by exhaustive split search and return each row's probability at depths 0 to ``depth``."""
    probs_by_depth = np.empty((depth + 1, len(labels)))

    def split_node(rows, level):
        train_rows = rows[is_train[rows]]
        probs_by_depth[level:, rows] = positive_rate = labels[train_rows].mean()
        if level == depth or positive_rate in (0, 1):
            return
        order = np.argsort(features[train_rows], axis=0)
        values = np.take_along_axis(features[train_rows], order, axis=0)
        n_pos_left = labels[train_rows][order].cumsum(axis=0)[:-1]
        n_left = np.arange(1, len(train_rows))[:, None]
        purity = n_pos_left**2 / n_left + (
            labels[train_rows].sum() - n_pos_left
        ) ** 2 / (len(train_rows) - n_left)
        purity[values[:-1] == values[1:]] = -1
        split_idx, feature = np.unravel_index(purity.argmax(), purity.shape)
        if purity[split_idx, feature] >= 0:
            is_left = (
                features[rows, feature]
                <= values[split_idx : split_idx + 2, feature].mean()
            )
            split_node(rows[is_left], level + 1)
            split_node(rows[~is_left], level + 1)

    split_node(np.arange(len(labels)), 0)
    return probs_by_depth


def pairwise_auc(scores, labels):
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[labels == 0]
    return (pos_scores > neg_scores).mean() + (pos_scores == neg_scores).mean() / 2
