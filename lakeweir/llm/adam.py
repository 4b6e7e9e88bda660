"""The Adam optimizer (Kingma and Ba, 2015), used to train small models on a bounded sample."""

import numpy as np


class Adam:
    """Updates the parameter arrays in place, with a learning rate that decays to zero over ``steps`` updates."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.done = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        lr = self.rate * min(1, 2 * (1 - self.done / self.steps))
        self.done += 1
        for parameter, gradient, exp_avg, exp_avg_sq in zip(
            self.parameters, gradients, self.means, self.squares
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            parameter -= (
                lr
                * (exp_avg / (1 - 0.9**self.done))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self.done)) + 1e-8)
            )
