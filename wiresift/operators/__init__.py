"""DataFrame transformations for sessionization, host behaviour, cleaning, scaling, splitting and detection."""
