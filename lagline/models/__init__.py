"""Neural network families and the Spark jobs for training and scoring them."""
