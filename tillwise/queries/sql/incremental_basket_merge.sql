FROM {silver_transform}
