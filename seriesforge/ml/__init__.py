"""Train, register, score and explain models that predict the air-quality level.

Row-level data stays on the executors. Only models and fixed-size summaries are collected.
"""
