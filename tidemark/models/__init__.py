"""Model training and scoring whose numeric kernels run on executors."""
