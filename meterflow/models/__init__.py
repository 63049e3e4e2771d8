"""Models trained on meter readings: load shapes, forecasting and fault detection."""
