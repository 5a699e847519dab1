SELECT * FROM typed_features
