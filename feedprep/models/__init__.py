"""Distributed training and scoring of the linear + neural classifier."""
