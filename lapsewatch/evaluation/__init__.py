"""Evaluation metrics for risk scores, computed from `model_name`, `score` and `outcome` columns.

All models are evaluated in the same pass, without collecting a model's scores into a single task.
"""
