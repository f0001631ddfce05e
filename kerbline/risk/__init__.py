"""Impact forecasting by zone and hour: training data, random forest model, validation and inference."""
