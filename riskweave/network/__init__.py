"""Graph neural network for account scoring: parameters, inference, training and explainability."""
